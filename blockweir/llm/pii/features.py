"""Extract format and context features from candidate PII spans."""

import re

from blockweir.llm.pii.patterns import (
    CANDIDATE_KINDS,
    Span,
    digit_groups,
    iban_remainder,
    is_ip_address,
    passes_luhn,
)

# Context keywords for each kind of PII, in English, German, French and Spanish.
PERSONAL_CUES = {
    "mailbox": "email mail contact write kontakt courriel correo".split(),
    "device": "ip ipv6 mac address host client adresse dirección".split(),
    "account": "card visa mastercard amex iban account karte konto carte compte tarjeta cuenta".split(),
    "telephone": "phone telephone tel mobile cell fax call telefon handy téléphone portable teléfono móvil".split(),
    "identity": "ssn security passport taxpayer ausweis passeport pasaporte".split(),
    "birthdate": "born birth birthday dob geboren geburtsdatum naissance nacimiento".split(),
    "secret": "password passwd pwd secret token key apikey bearer passwort passe contraseña clave".split(),
}
# Context keywords indicating that a number or code is not PII.
IMPERSONAL_CUES = (
    "order invoice tracking serial isbn sku part ticket reference version build release commit checksum sha256 md5 "
    "hash request total price population published updated time status bestellung rechnung commande facture pedido"
).split()

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W_]+")
_HEX = re.compile(r"[0-9A-Fa-f]+")
_NEIGHBOURING_DIGITS = re.compile(r"[ ().,/-]{1,2}([0-9]+)")


def extract_features(text: str, span: Span) -> list[float]:
    """Return a fixed-length feature vector for a candidate span."""
    # Reverse the left context so that both contexts are scanned outwards from the span.
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start][::-1]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    preceding_words = [
        word[::-1].lower() for word in _WORD.findall(left_context)[:_CONTEXT_WORDS]
    ]
    return [
        *(span.kind == kind for kind in CANDIDATE_KINDS),
        *_format_features(span.kind, text[span.start : span.end]),
        *_boundary_features(left_context),
        *_boundary_features(right_context),
        left_context.lstrip(" \"'")[:1] in (":", "="),
        _keyword_distance(preceding_words, PERSONAL_CUES[span.kind]),
        _keyword_distance(preceding_words, IMPERSONAL_CUES),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    groups = digit_groups(value) or [""]
    sizes = [len(group) for group in groups]
    return [
        len(value),
        len(set(value)),
        sum(map(str.islower, value)),
        sum(map(str.isupper, value)),
        sum(sizes),
        len(sizes),
        min(sizes),
        max(sizes),
        sizes[0],
        sizes[-1],
        int(groups[0][:1] or -1),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", "/", ":", "(", "[", "@", " at ", "dot")
        ),
        _HEX.fullmatch(value) is not None,
        _passes_validation(kind, value, groups),
    ]


def _passes_validation(kind: str, value: str, groups: list[str]) -> bool:
    if kind == "account":
        return (
            iban_remainder(value) == 1
            if value[0].isalpha()
            else passes_luhn("".join(groups))
        )
    return kind == "device" and is_ip_address(groups)


def _boundary_features(context: str) -> list[float]:
    """Return features for one span boundary: whether it splits a word, and how many digits follow a separator."""
    match = _NEIGHBOURING_DIGITS.match(context)
    num_digits = len(match[1]) if match else 0
    return [
        context[:1].isalnum(),
        num_digits,
        num_digits > 0 and not context.startswith(" "),
    ]


def _keyword_distance(words: list[str], cues: list[str]) -> int:
    return next(
        (index for index, word in enumerate(words) if word in cues), _CONTEXT_WORDS
    )
