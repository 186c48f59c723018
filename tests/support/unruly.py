"""Fuzzed chain data that conforms to the table schemas but ignores all other invariants.

IDs are drawn at random from small ranges, so allocations are closed repeatedly, both before and after they
are created. Epochs go backwards, optional values are null, and logs are deliberately corrupted, duplicated
and orphaned.
"""

from datetime import timedelta
from random import Random

from blockweir.sources.schemas import HISTORY_TABLES, HistoryTable
from tests.support.chain import UNIT, Chain, word

_EDGE_CASE_AMOUNTS = [
    0,
    1,
    5 * UNIT // 2,
    3 * UNIT,
    1000 * UNIT + UNIT // 2,
    1001 * UNIT,
    9900 * UNIT,
    10**29 - 1,
]
_ID_CARDINALITIES = {
    "allocation_id": 45,
    "dispute_id": 25,
    "linked_dispute_id": 25,
    "deployment_id": 14,
    "poi": 3,
}
_ID_CARDINALITIES |= {
    "indexer": 4,
    "service_provider": 3,
    "receiver": 3,
    "payer": 2,
    "collector": 1,
}
_ID_CARDINALITIES |= {"curator": 12, "from_address": 30, "to_address": 30}
_NULLABLE_COLUMNS = {
    "allocation_events": {"old_tokens", "current_epoch", "force_closed"},
    "curation_events": {"curation_tax"},
    "dispute_events": {
        "linked_dispute_id",
        "indexer",
        "fisherman",
        "tokens",
        "allocation_id",
        "poi",
    },
    "escrow_events": {"thaw_end_timestamp", "payment_type"},
}
_LOG_CORRUPTIONS = [
    lambda log: {"topics": None},
    lambda log: {"topics": []},
    lambda log: {"topics": [None, *log["topics"][1:]]},
    lambda log: {"topics": [*log["topics"][:-1], None]},
    lambda log: {"topics": [*log["topics"], word(1)]},
    lambda log: {"topics": [word(7), *log["topics"][1:]]},
    lambda log: {"data": None},
    lambda log: {"data": log["data"][:-1]},
    lambda log: {"data": log["data"][:-2]},
    lambda log: {"data": log["data"][:-2] + "zz"},
    lambda log: {"data": log["data"] + "ff"},
    lambda log: {"block_hash": word(666)},
    lambda log: {"block_hash": word(667)},
    lambda log: {"address": log["address"][:-4] + "dead"},
    lambda log: {name: log[name].upper() for name in ("address", "data")},
    lambda log: {"topics": [topic.upper() for topic in log["topics"]]},
]


def populate_fuzzed_chain(chain: Chain, seed: int) -> Chain:
    """Add about 700 history events, 300 raw logs and related peer records to ``chain``."""
    rng = Random(seed)
    for _ in range(700):
        table, event, values = _generate_random_event(rng)
        block = 1000 * rng.randrange(250)
        if "current_epoch" in values:
            values["current_epoch"] = (
                rng.randrange(14) if rng.random() < 0.1 else block // 20_000
            )
        values |= {
            name: None
            for name in values
            if name in _NULLABLE_COLUMNS.get(table.name, ()) and rng.random() < 0.1
        }
        row = chain.sealed(event, block, tx=block, time=block * 30, **values)
        _add_peer_records(chain, row, rng)
        if event == "QueryFeesCollected":
            parties = {"payer": values["payer"], "receiver": values["service_provider"]}
            for _ in range(rng.randrange(3)):
                chain.sealed(
                    "EscrowCollected",
                    block,
                    tx=block,
                    tokens=values["tokens_collected"],
                    **parties,
                )

    _add_rare_cases(chain)

    for _ in range(300):
        _, event, values = _generate_random_event(rng)
        if rng.random() < 0.1:
            event, values = rng.choice(
                [("Approval", {"tokens": 2**256 - 1}), ("Collected", {"tokens": UNIT})]
            )
        block = 1000 * rng.randrange(230, 420)
        log = chain.logged(
            event, block, tx=rng.randrange(1, 200), header=block % 17_000 > 0, **values
        )
        log["fetched_at"] += timedelta(
            seconds=rng.choice([0, 595, 595.9, 596, 400_000])
        )
        if rng.random() < 0.25:
            log |= rng.choice(_LOG_CORRUPTIONS)(log)
        chain.tables["raw_logs"] += [log] * rng.choice([0, 0, 0, 1, 3])

    for name in ("raw_logs", "block_headers", "peer_entities"):
        rng.shuffle(chain.tables[name])
    return chain


def _add_rare_cases(chain: Chain) -> None:
    """Add cases fuzzing rarely produces: similar curators, and allocations around the 28-day idle threshold."""
    for curator, deployments in {
        20: [1, 2, 3],
        21: [1, 2, 3],
        22: [1, 2, 3, 4, 5],
        23: [1, 2, 6],
    }.items():
        for deployment in deployments:
            chain.sealed(
                "Signalled", 500, curator=curator, deployment_id=deployment, signal=UNIT
            )
    now, max_idle = 250_000 * 30, 28 * 86_400
    for i, (deployment, idle_seconds) in enumerate(
        [(50, 0), (50, max_idle + 1), (51, max_idle), (52, 2 * max_idle - 1)]
    ):
        chain.sealed(
            "AllocationCreated",
            500,
            time=now - idle_seconds,
            allocation_id=100 + i,
            deployment_id=deployment,
        )


def _generate_random_event(rng: Random) -> tuple[HistoryTable, str, dict]:
    table = rng.choice(HISTORY_TABLES)
    event = rng.choice(
        [*table.events, *{"Signalled", "AllocationClosed"} & table.events.keys()]
    )

    def generate_value(name: str):
        if table.parameters[name] == "bytes":
            return rng.randbytes(rng.choice([0, 3, 32, 33]))
        if name == "disputed_block":
            return rng.choice([9, 10**38 - 1, 10**38, 2**256 - 1])
        if "tokens" in name or name in ("signal", "curation_tax"):
            return rng.choice(_EDGE_CASE_AMOUNTS)
        return rng.randrange(_ID_CARDINALITIES.get(name, 2))

    return table, event, {name: generate_value(name) for name in table.events[event]}


def _add_peer_records(chain: Chain, row: dict, rng: Random) -> None:
    block = row["block_number"]
    for _ in range(rng.choice([0, 1, 1, 1, 2]) if block < 240_000 else 0):
        convert_case = rng.choice([str.lower, str.upper])
        if row["event_name"] == "AllocationCreated":
            closed_block = rng.choice([None, block + 90_000])
            chain.peer(
                convert_case(row["allocation_id"]),
                "Allocation",
                block,
                closed_block=closed_block,
                created_epoch=block % 7,
            )
        elif row["event_name"] in ("Deposit", "Withdraw", "EscrowCollected"):
            payment_id = (
                f"{row['tx_hash']}-{row['log_index'] + rng.choice([0, 0, 0, 0, 50])}"
            )
            chain.peer(
                convert_case(payment_id),
                row["event_name"],
                block,
                tokens=rng.choice([row["tokens"], None, "9"]),
            )
