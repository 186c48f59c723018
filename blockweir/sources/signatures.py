"""Event signature hashing, used to identify the event type of a log.

The hash is Keccak-256, which differs from SHA3-256 in its padding and is not available in ``hashlib`` or Spark.
It runs once per declared event at project load time, never on row data. The implementation follows FIPS 202.
"""

_RATE_BYTES = 136
_LANE_MASK = 2**64 - 1


def compute_event_topic(signature: str) -> str:
    """Return ``topic0`` for an event signature such as ``Transfer(address,address,uint256)``."""
    message = bytearray(signature.encode() + b"\x01")
    message += bytes(-len(message) % _RATE_BYTES)
    message[-1] |= 0x80
    lanes = [0] * 25
    for offset in range(0, len(message), 8):
        lanes[offset % _RATE_BYTES // 8] ^= int.from_bytes(
            message[offset : offset + 8], "little"
        )
        if (offset + 8) % _RATE_BYTES == 0:
            lanes = _permute(lanes)
    return "0x" + b"".join(lane.to_bytes(8, "little") for lane in lanes[:4]).hex()


def _rotate(lane: int, bits: int) -> int:
    return (lane << bits % 64 | lane >> 64 - bits % 64) & _LANE_MASK


def _permute(lanes: list[int]) -> list[int]:
    """Apply the Keccak-f[1600] permutation. The lane at column x and row y has index ``x + 5 * y``."""
    lfsr = 1
    for _ in range(24):
        parity = [
            lanes[x] ^ lanes[x + 5] ^ lanes[x + 10] ^ lanes[x + 15] ^ lanes[x + 20]
            for x in range(5)
        ]
        lanes = [
            lane ^ parity[(i - 1) % 5] ^ _rotate(parity[(i + 1) % 5], 1)
            for i, lane in enumerate(lanes)
        ]

        permuted, x, y = lanes.copy(), 1, 0
        for step in range(1, 25):
            source_index = x + 5 * y
            x, y = y, (2 * x + 3 * y) % 5
            permuted[x + 5 * y] = _rotate(lanes[source_index], step * (step + 1) // 2)

        rows = [permuted[offset : offset + 5] for offset in range(0, 25, 5)]
        lanes = [
            row[x] ^ ~row[(x + 1) % 5] & row[(x + 2) % 5]
            for row in rows
            for x in range(5)
        ]

        for j in range(7):
            lanes[0] ^= (lfsr & 1) << 2**j - 1
            lfsr = (lfsr << 1 ^ (lfsr >> 7) * 0x71) & 0xFF
    return lanes
