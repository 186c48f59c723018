"""ABI types for event parameters and their encoded sizes."""

import re
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

from blockweir.errors import ConfigurationError

_ELEMENTARY_TYPE = re.compile(r"address|bool|string|bytes\d*|u?int\d+")
_ARRAY_TYPE = re.compile(r"(.+)\[([1-9]\d{0,5})?\]")


@dataclass(frozen=True)
class AbiType:
    """An elementary type, a tuple of ``members``, or an array of ``element`` with an optional fixed ``length``."""

    name: str
    members: tuple["AbiType", ...] = ()
    element: "AbiType | None" = None
    length: int | None = None

    @property
    def is_composite(self) -> bool:
        return bool(self.members or self.element)

    @property
    def is_dynamic(self) -> bool:
        """Whether the encoded size is variable. Dynamic values are stored in the tail, with an offset in the head."""
        if self.element:
            return self.length is None or self.element.is_dynamic
        return self.name in ("bytes", "string") or any(
            member.is_dynamic for member in self.members
        )

    @property
    def words(self) -> int:
        """The number of 32-byte words this type occupies in the head of the encoding."""
        if self.is_dynamic or not self.is_composite:
            return 1
        return (
            self.length * self.element.words
            if self.element
            else sum(member.words for member in self.members)
        )


@cache
def abi_type(name: str) -> AbiType:
    """Parse a type name from a signature, such as ``int128`` or ``(address,uint256[2])[]``."""
    if _ELEMENTARY_TYPE.fullmatch(name):
        return AbiType(name)
    if array_match := _ARRAY_TYPE.fullmatch(name):
        return AbiType(
            name,
            element=abi_type(array_match[1]),
            length=int(array_match[2]) if array_match[2] else None,
        )
    if not (name.startswith("(") and name.endswith(")")):
        raise ConfigurationError(f"the type {name!r} is unsupported")
    depths = accumulate((char == "(") - (char == ")") for char in name)
    boundaries = [
        0,
        *(i for i, depth in enumerate(depths) if depth == 1 and name[i] == ","),
        len(name) - 1,
    ]
    return AbiType(
        name,
        members=tuple(
            abi_type(name[start + 1 : end]) for start, end in pairwise(boundaries)
        ),
    )
