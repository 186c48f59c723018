"""Validate and decode the ``topics`` and ``data`` columns of a log according to the Ethereum ABI.

Indexed parameters occupy the topics after the first; non-indexed parameters occupy 32-byte words at the
start of ``data``. The head word of a dynamic parameter is an offset to its length, which is followed by
its content. Tuple members and array elements use the same encoding recursively.

Each function takes the layouts of multiple events, keyed by the log's ``table_name`` column, and returns
a single expression covering all of them. Most layouts are shared between events, so the expression stays
small. It is built as a SQL string from scalar functions, which support Spark code generation; iterating
over a layout with higher-order array functions would be interpreted and slower. Only arrays, tuples,
negative numbers and numbers wider than 120 bits use higher-order functions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr

from blockweir.functions.abi_types import AbiType, abi_type

WORD_DIGITS = 64

# No block can hold this many bytes, so larger offsets and lengths are still out of range when clamped to it.
_OVERFLOW_SENTINEL = 2**28

# A number of up to 30 hex digits fits in a decimal, and each half fits the 64-bit limit of Spark's conv.
_NARROW_DIGITS = 30
# Wider numbers use three limbs of this many decimal digits, which leaves headroom for a 32-bit shift.
_LIMB_DIGITS = 26
_HEX_DIGITS = "0123456789abcdef"
_DATA_DIGITS = "(octet_length(data) - 2)"

# Returns the SQL expression for the last N hex digits of a word.
_WordReader = Callable[[int], str]


@dataclass(frozen=True)
class Field:
    """A parameter's location in a log: ``slot`` is a topic index if it is indexed, otherwise a data word index."""

    kind: AbiType
    is_indexed: bool
    slot: int


Layout = Sequence[Field]


def layout_of(parameters: Iterable[tuple[str, bool]]) -> Layout:
    """Build an event's field layout from ``(ABI type, is_indexed)`` pairs."""
    next_slot = {True: 1, False: 0}
    layout = []
    for type_name, is_indexed in parameters:
        data_type = abi_type(type_name)
        # For indexed dynamic and composite types, the topic holds only a hash of the value.
        if is_indexed and (data_type.is_dynamic or data_type.is_composite):
            data_type = abi_type("bytes32")
        layout.append(Field(data_type, is_indexed, next_slot[is_indexed]))
        next_slot[is_indexed] += data_type.words
    return layout


def topics_are_well_formed(layouts: Mapping[str, Layout]) -> Column:
    """Check that the signature topic is followed by exactly one word per indexed parameter. Never null."""

    def count_indexed(layout: Layout) -> int:
        return sum(field.is_indexed for field in layout)

    conditions = [
        f"size(topics) = {_case_by_event(layouts, lambda layout: str(1 + count_indexed(layout)))}"
    ]
    for slot in range(1, 1 + max(map(count_indexed, layouts.values()), default=0)):
        topic = f"get(topics, {slot})"
        is_word = (
            f"upper({topic}) = '0X' || hex(unhex(substr({topic}, -{WORD_DIGITS})))"
        )
        conditions.append(f"size(topics) <= {slot} OR {is_word}")
    return _all_true(conditions)


def data_is_well_formed(layouts: Mapping[str, Layout]) -> Column:
    """Check that ``data`` is valid, even-length hex containing every head word and all dynamic content. Never null.

    The total size of an array or tuple must not exceed the size of ``data``. Otherwise, offsets that repeatedly
    point at the same content could make a small log decode to gigabytes.
    """
    data_digits = _DATA_DIGITS
    is_hex = f"substr(data, 1, 2) IN ('0x', '0X') AND unhex({_slice_hex('data', 0, data_digits)}) IS NOT NULL"

    def count_head_digits(layout: Layout) -> str:
        return str(
            WORD_DIGITS
            * sum(field.kind.words for field in layout if not field.is_indexed)
        )

    def check_field_bounds(field: Field) -> str:
        offset = _byte_count_to_hex_digits(_read_word(field))
        required_digits = (
            _size(field.kind, offset)
            if field.kind.is_composite
            else " + ".join(_content_extent(offset))
        )
        return f"{required_digits} <= {data_digits}"

    def check_layout_bounds(layout: Layout) -> str:
        return (
            " AND ".join(
                check_field_bounds(field) for field in layout if field.kind.is_dynamic
            )
            or "true"
        )

    return _all_true(
        [
            f"{data_digits} % 2 = 0",
            f"{data_digits} >= {_case_by_event(layouts, count_head_digits)}",
            f"if({is_hex}, {_case_by_event(layouts, check_layout_bounds)}, false)",
        ]
    )


def decode_parameters(layouts: Mapping[str, Layout]) -> Column:
    """Decode the parameters of a well-formed log into an array of strings, in declaration order.

    Numbers are base 10 with full 256-bit precision, booleans are ``true`` or ``false``, strings are plain text, and
    other types are lowercase hex. Arrays and tuples become JSON arrays of these strings, parsable with ``from_json``.
    """

    def decode_at_index(index: int) -> str:
        return _case_by_event(
            layouts,
            lambda layout: _text(layout[index]) if index < len(layout) else "NULL",
        )

    values = ", ".join(
        map(decode_at_index, range(max(map(len, layouts.values()), default=0)))
    )
    count = _case_by_event(layouts, lambda layout: str(len(layout)))
    return expr(f"slice(CAST(array({values}) AS ARRAY<STRING>), 1, {count})")


def _case_by_event(
    layouts: Mapping[str, Layout], build_expr: Callable[[Layout], str]
) -> str:
    """Build a CASE expression on ``table_name``, grouping events with identical expressions into one branch."""
    tables_by_expr = defaultdict(list)
    for table_name, layout in layouts.items():
        tables_by_expr[build_expr(layout)].append(f"'{table_name}'")
    *branch_exprs, default_expr = sorted(
        tables_by_expr, key=lambda sql: len(tables_by_expr[sql])
    ) or ["NULL"]
    branches = " ".join(
        f"WHEN table_name IN ({', '.join(tables_by_expr[sql])}) THEN {sql}"
        for sql in branch_exprs
    )
    return f"CASE {branches} ELSE {default_expr} END" if branch_exprs else default_expr


def _text(field: Field) -> str:
    if field.kind.is_dynamic:
        return _decode_value_at(
            field.kind, _byte_count_to_hex_digits(_read_word(field))
        )
    if field.kind.is_composite:
        return _decode_value_at(field.kind, str(field.slot * WORD_DIGITS))
    return _decode_word(field.kind.name, partial(_read_word, field))


def _decode_value_at(data_type: AbiType, offset: str) -> str:
    """Build SQL that decodes the value starting ``offset`` hex digits into ``data``."""

    def decode_as_json(child_type: AbiType, start: str) -> str:
        decoded = _decode_value_at(child_type, start)
        return (
            decoded
            if child_type.is_composite
            else f"trim(BOTH '[]' FROM to_json(array({decoded})))"
        )

    if data_type.is_composite:
        return _bind_start_offset(
            data_type,
            offset,
            lambda start: f"'[' || array_join({_parts(data_type, start, decode_as_json)}, ',') || ']'",
        )
    if data_type.is_dynamic:
        content = _slice_hex("data", *_content_extent(offset))
        return (
            f"make_valid_utf8(string(unhex({content})))"
            if data_type.name == "string"
            else _format_hex(content)
        )
    return _decode_word(
        data_type.name,
        lambda digits: _slice_hex("data", f"{offset} + {WORD_DIGITS - digits}", digits),
    )


def _size(data_type: AbiType, offset: str) -> str:
    """Build SQL for a dynamic value's total size in hex digits. Null if out of bounds or larger than ``data``."""

    def measure_content(start: str) -> str:
        content_start, length = _content_extent(start)
        return f"if({content_start} + {length} <= {_DATA_DIGITS}, bigint({WORD_DIGITS} + {length}), NULL)"

    def measure_tuple(start: str) -> str:
        head_size = WORD_DIGITS * sum(member.words for member in data_type.members)
        tail_size = " + ".join(
            _size(*member)
            for member in _locate_tuple_members(data_type, start)
            if member[0].is_dynamic
        )
        return f"if({start} + {head_size} <= {_DATA_DIGITS}, {head_size} + {tail_size}, NULL)"

    def measure_array(start: str) -> str:
        base_offset, count, indices, index_var, element_offset = _locate_array_elements(
            data_type, start
        )
        total_size = head_size = (
            f"bigint({count}) * {WORD_DIGITS * data_type.element.words}"
        )
        if data_type.element.is_dynamic:
            merge_expr = f"if(taken <= {_DATA_DIGITS}, taken + {_size(data_type.element, element_offset)}, NULL)"
            total_size = f"aggregate({indices}, {head_size}, (taken, {index_var}) -> {merge_expr})"
        return f"if({base_offset} + {head_size} <= {_DATA_DIGITS}, {total_size}, NULL)"

    measure = (
        measure_tuple
        if data_type.members
        else measure_array if data_type.element else measure_content
    )
    return _bind_start_offset(
        data_type,
        offset,
        lambda start: f"if({start} < {_DATA_DIGITS}, {measure(start)}, NULL)",
    )


def _parts(
    data_type: AbiType, start: str, build_expr: Callable[[AbiType, str], str]
) -> str:
    """Build a SQL array by applying ``build_expr`` to the type and offset of each tuple member or array element."""
    if data_type.members:
        return f"array({', '.join(build_expr(*member) for member in _locate_tuple_members(data_type, start))})"
    _, _, indices, index_var, element_offset = _locate_array_elements(data_type, start)
    return f"transform({indices}, {index_var} -> {build_expr(data_type.element, element_offset)})"


def _locate_tuple_members(tuple_type: AbiType, start: str) -> list[tuple[AbiType, str]]:
    word_offsets = accumulate(
        (member.words for member in tuple_type.members), initial=0
    )
    return [
        (member, _resolve_offset(member, start, str(offset)))
        for member, offset in zip(tuple_type.members, word_offsets)
    ]


def _locate_array_elements(
    array_type: AbiType, start: str
) -> tuple[str, str, str, str, str]:
    """Return SQL for an array's base offset, element count, indices, index variable and the offset at that index."""
    base_offset, count = start, str(array_type.length)
    if array_type.length is None:
        base_offset, digits = _content_extent(start)
        count = f"({digits} DIV 2)"
    index_var = f"place_{len(array_type.name)}"
    indices = f"slice(sequence(0, int({count})), 1, int({count}))"
    return (
        base_offset,
        count,
        indices,
        index_var,
        _resolve_offset(
            array_type.element, base_offset, f"{index_var} * {array_type.element.words}"
        ),
    )


def _resolve_offset(child_type: AbiType, base_offset: str, word_offset: str) -> str:
    """Resolve a child's offset: static values are inline, dynamic ones use a pointer relative to ``base_offset``."""
    head_offset = f"({base_offset} + {word_offset} * {WORD_DIGITS})"
    return (
        f"({base_offset} + {_byte_count_to_hex_digits(_slice_hex('data', head_offset, WORD_DIGITS))})"
        if child_type.is_dynamic
        else head_offset
    )


def _bind_start_offset(
    data_type: AbiType, offset: str, body: Callable[[str], str]
) -> str:
    # A type's name is longer than those of its children, so each nesting level gets a distinct variable name.
    return _let(f"start_{len(data_type.name)}", offset, body)


def _let(variable: str, value: str, body: Callable[[str], str]) -> str:
    return f"transform(array({value}), {variable} -> {body(variable)})[0]"


def _decode_word(type_name: str, read_word: _WordReader) -> str:
    word = read_word(WORD_DIGITS)
    if type_name == "address":
        return _format_hex(read_word(40))
    if type_name.startswith("uint"):
        return _hex_to_decimal(read_word)
    if type_name.startswith("int"):
        return f"if(left({word}, 1) < '8', {_hex_to_decimal(read_word)}, '-' || {_negated_hex_to_decimal(word)})"
    if type_name == "bool":
        return f"if({word} = repeat('0', {WORD_DIGITS}), 'false', 'true')"
    digits = 2 * int(type_name.removeprefix("bytes"))
    return _format_hex(f"left({word}, {digits})" if digits < WORD_DIGITS else word)


def _negated_hex_to_decimal(word: str) -> str:
    """Negate in two's complement: keep trailing zeros, subtract the last nonzero digit from 16 and the rest from 15."""
    digits = f"trim(TRAILING '0' FROM lower({word}))"
    leading_digits = f"translate(left({digits}, length({digits}) - 1), '{_HEX_DIGITS}', '{_HEX_DIGITS[::-1]}')"
    last_digit = (
        f"translate(right({digits}, 1), '{_HEX_DIGITS[1:]}', '{_HEX_DIGITS[:0:-1]}')"
    )
    negated = f"rpad({leading_digits} || {last_digit}, {WORD_DIGITS}, '0')"
    return _let(
        "negated",
        negated,
        lambda variable: _hex_to_decimal(lambda count: f"right({variable}, {count})"),
    )


def _hex_to_decimal(read_word: _WordReader) -> str:
    half_width = _NARROW_DIGITS // 2
    high = f"left({read_word(_NARROW_DIGITS)}, {half_width})"
    low = read_word(half_width)
    narrow_expr = f"string(bigint(conv({high}, 16, 10)) * {16**half_width}BD + bigint(conv({low}, 16, 10)))"
    is_narrow = f"startswith({read_word(WORD_DIGITS)}, '{'0' * (WORD_DIGITS - _NARROW_DIGITS)}')"
    return f"if({is_narrow}, {narrow_expr}, {_wide_hex_to_decimal(read_word(WORD_DIGITS))})"


def _wide_hex_to_decimal(word: str) -> str:
    """Convert to base 10 with Horner's method, eight hex digits per step. Limb overflow is carried in the next step."""
    base = f"{10**_LIMB_DIGITS}BD"
    shift = f"{16**8}BD"
    next_digits = f"bigint(conv(substr({word}, digit, 8), 16, 10))"
    low = f"limbs[0] % {base}"
    middle = f"(limbs[1] + limbs[0] DIV {base})"
    high = f"(limbs[2] + {middle} DIV {base})"
    middle = f"{middle} % {base}"
    return f"""aggregate(
        sequence(1, {WORD_DIGITS}, 8),
        array_repeat(CAST(0 AS DECIMAL(38, 0)), 3),
        (limbs, digit) -> array({low} * {shift} + {next_digits}, {middle} * {shift}, {high} * {shift}),
        limbs -> trim(LEADING '0' FROM concat(
            string({high}), lpad(string({middle}), {_LIMB_DIGITS}, '0'), lpad(string({low}), {_LIMB_DIGITS}, '0')
        ))
    )"""


def _read_word(field: Field, last_digits: int = WORD_DIGITS) -> str:
    hex_expr, end_slot = (
        (f"get(topics, {field.slot})", 1)
        if field.is_indexed
        else ("data", field.slot + 1)
    )
    return _slice_hex(hex_expr, end_slot * WORD_DIGITS - last_digits, last_digits)


def _content_extent(offset: str) -> tuple[str, str]:
    """Return SQL for the start and length, in hex digits, of the content whose length prefix is at ``offset``."""
    return f"({offset} + {WORD_DIGITS})", _byte_count_to_hex_digits(
        _slice_hex("data", offset, WORD_DIGITS)
    )


def _byte_count_to_hex_digits(word: str) -> str:
    """Double a word's byte count, first clamping values of 8 or more significant digits to ``_OVERFLOW_SENTINEL``."""
    leading_digits = f"'0' || substr(trim(LEADING '0' FROM {word}), 1, 8)"
    return (
        f"2 * int(least(bigint(conv({leading_digits}, 16, 10)), {_OVERFLOW_SENTINEL}))"
    )


def _slice_hex(hex_expr: str, offset: int | str, length: int | str) -> str:
    # Binary values can be sliced directly, whereas strings are scanned character by character.
    return f"string(substr(binary({hex_expr}), 3 + {offset}, {length}))"


def _format_hex(digits: str) -> str:
    return f"concat('0x', lower({digits}))"


def _all_true(conditions: Iterable[str]) -> Column:
    return expr(
        f"coalesce({' AND '.join(f'({condition})' for condition in conditions)}, false)"
    )
