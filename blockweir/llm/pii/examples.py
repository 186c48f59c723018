"""Generate synthetic training sentences with fake PII and hard negatives, for teams without labelled data."""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blockweir.llm.pii.features import IMPERSONAL_CUES, PERSONAL_CUES
from blockweir.llm.pii.patterns import iban_remainder, passes_luhn
from blockweir.llm.workers import make_arrow_udf
from blockweir.sources.scratch import materialized

EXAMPLE_ROWS = 6_000

# Fraction of the numbers preceded by a cue word whose digits are randomly regrouped.
_REGROUPED_SHARE = 0.4

# Each template placeholder is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_PII_TEMPLATES = {
    "mailbox": [
        "?????.???? [at] ?????? [dot] com",
        "??????##(at)?????.org",
        "?????? at ??????? dot net",
        "???é?.?????@??????.fr",
        "ü????.##@????#.???????.de",
        "????? @ ??????.com",
        "??? [at] ???? [dot] ?? [dot] ????? [dot] ??? [dot] ?? [dot] ???? [dot] ??",
    ],
    "device": [
        "2001:~~~:~~~~::~~~",
        "2a0~:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~",
        "~~:~~:~~:~~:~~:~~",
        "1##.%#.1##.%#",
    ],
    "account": [
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "3### ###### #####",
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 WXYZ #### #### #### ##",
    ],
    "telephone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "0%# ########",
        "0%##/#######",
        "0% ## ## ## ##",
        "0%# #### ####",
        "00%# %## ######",
    ],
    "identity": ["%##-##-####", "1##-##-####", "0##-##-####"],
    "secret": ["??_" + "*" * 28, "???-" + "*" * 44, "*" * 40],
}
# Formats that are PII only when the context indicates it.
_AMBIGUOUS_TEMPLATES = {
    "telephone": ["%#########", "%##-####", "%## ### ###"],
    "birthdate": ["19##-0%-1#", "0%/1#/19##", "1#.0%.19##", "20##-0%-2#"],
    "secret": [
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "??????##",
        "*********!",
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ],
}
# Formats that are non-PII only when the context indicates it.
_CONTEXTUAL_NON_PII_TEMPLATES = [
    "%###############",
    "%###-####-####-####",
    "%##-%##-####",
    "*" * 40,
]
_NON_PII_TEMPLATES = [
    "19##-20##",
    "1### 1### 1### 2###",
    "%# ## ### %# ## #%# ##",
    "%## %## %## %## %## %##",
    "% ### ### ###",
    "%#.###.###",
    "%.########",
    "%###.####",
    "%######",
    "17###########",
    "#" * 24,
    "#" * 60,
    "978-#-###-#####-#",
    "20##-0%-1# 1#:2#:3#",
    "1#:2#:3#",
    "%.##.%###.#",
    "???::??????",
    "????????",
    "?????????????.",
    "//???.??????.org/?????",
    "????????? at ??????.com",
    "?????-??-???-???????-20##",
]
_NUMERIC_TEMPLATES = {
    *_PII_TEMPLATES["telephone"],
    *_AMBIGUOUS_TEMPLATES["telephone"],
    "%###############",
    "%### #### #### ####",
}
_FILLER_WORDS = "the of and to in is was for with my your our please here see new und der die de la le et el y que".split()
_CUE_TEMPLATES = [
    "{} ",
    "{}: ",
    "{} is ",
    "{} no. ",
    "{} number: ",
    '{} = "',
    "{}=",
    "{} me on ",
]
_EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def made_up_examples(
    spark: SparkSession, num_rows: int = EXAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` synthetic texts labelled with their PII ``spans``. No real personal data is used."""

    def generate_batch(row_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                _generate_example(Random(f"{seed}/{row_id}"))
                for row_id in row_ids.to_pylist()
            ],
            _EXAMPLE_TYPE,
        )

    generate_udf = make_arrow_udf(spark, generate_batch, _EXAMPLE_TYPE)
    return materialized(
        spark.range(num_rows)
        .select(generate_udf("id").alias("example"))
        .select("example.*")
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[int, int]]]:
    """Return a sentence containing two generated values, occasionally adjacent, and its PII spans."""
    text, spans = _generate_filler_text(rng), []
    for _ in range(2):
        template, cues, is_pii = _choose_template(rng)
        if cues:
            cue = rng.choice(cues)
            text += rng.choice(_CUE_TEMPLATES).format(
                rng.choice([cue, cue.title(), cue.upper()])
            )
        closing_quote = '"' if text.endswith('"') else ""
        value = _with_check_digits(_fill_template(template, rng), rng)
        if cues and template in _NUMERIC_TEMPLATES and rng.random() < _REGROUPED_SHARE:
            value = _regroup_digits(value, rng)
        if is_pii:
            spans.append((len(text), len(text) + len(value)))
        text += (
            value
            + closing_quote
            + rng.choice([" ", " ", " ", ", ", ". ", "\n", "! "])
            + _generate_filler_text(rng)
        )
    return text.rstrip(), spans


def _choose_template(rng: Random) -> tuple[str, list[str], bool]:
    """Return a random template, the cue words that may precede it, and whether that combination is PII."""
    draw, has_cue = rng.random(), rng.random() < 0.5
    if draw < 0.35:
        kind = rng.choice(list(_PII_TEMPLATES))
        return (
            rng.choice(_PII_TEMPLATES[kind]),
            PERSONAL_CUES[kind] if has_cue else [],
            True,
        )
    kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
    if draw < 0.5:
        return rng.choice(_AMBIGUOUS_TEMPLATES[kind]), PERSONAL_CUES[kind], True
    if draw < 0.57:
        return rng.choice(_CONTEXTUAL_NON_PII_TEMPLATES), IMPERSONAL_CUES, False
    return (
        rng.choice(_AMBIGUOUS_TEMPLATES[kind] if draw < 0.72 else _NON_PII_TEMPLATES),
        IMPERSONAL_CUES if has_cue else [],
        False,
    )


def _with_check_digits(value: str, rng: Random) -> str:
    """Set valid check digits on all IBANs and half of the long numbers. The rest simulate mistyped card numbers."""
    if value[:2].isupper() and value[2:4] == "00" and value.replace(" ", "").isalnum():
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    digits = "".join(filter(str.isdigit, value))
    if len(digits) >= 15 and value[-1].isdigit() and rng.random() < 0.5:
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits[:-1] + check_digit)
        )
    return value


def _regroup_digits(number: str, rng: Random) -> str:
    digits = "".join(filter(str.isdigit, number))
    groups = []
    sizes = rng.choice([[1], [2], [1, 2, 2], [2, 3, 4]])
    while digits:
        size = rng.choice(sizes)
        groups.append(digits[:size])
        digits = digits[size:]
    return rng.choice("   .-").join(groups)


def _fill_template(template: str, rng: Random) -> str:
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)


def _generate_filler_text(rng: Random) -> str:
    choices = [*_FILLER_WORDS, *("?" * length for length in range(3, 12))]
    return "".join(
        f"{_fill_template(word, rng)} "
        for word in rng.choices(choices, k=rng.randrange(8))
    )
