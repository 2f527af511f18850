"""Generate realistic surrogates for PII entities, deterministically from a secret key."""

import hmac
import string
import unicodedata
from itertools import zip_longest
from random import Random

from stockloom.llm.pii_detection import NUMBER_KINDS, iban_remainder, luhn_remainder

# Consonants and vowels used to generate names, by script.
_LETTERS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτφχ", "αειου"),
}
# Suffixes that indicate a name's kind and gender, by script.
_ENDINGS = {
    "LATIN": {
        "female_name": "a ia ina ella ette",
        "male_name": "o us an ert old",
        "neutral_name": "en is ey",
        "surname": "son er ez ard ini ley",
        "female_surname": "ova",
    },
    "CYRILLIC": {
        "female_name": "а ина ия",
        "male_name": "ий ан ор",
        "neutral_name": "я",
        "surname": "ов ин ский",
        "female_surname": "ова ина ская",
    },
    "GREEK": {
        "female_name": "ία ίνη",
        "male_name": "ιος ης",
        "neutral_name": "ι",
        "surname": "όπουλος άκης",
        "female_surname": "οπούλου άκη",
    },
}
# Common characters for each kind of name, for scripts with one character per syllable.
_SYLLABLES = {
    "CJK": {
        "female_name": "芳娜静丽艳娟霞燕玲萍婷雪琳慧",
        "male_name": "伟强磊军勇杰涛超刚鹏辉斌浩峰",
        "surname": "钱冯褚卫蒋沈韩秦许吕施孔曹严魏陶姜戚谢邹",
    },
    "HANGUL": {
        "neutral_name": "민서수연영우윤은재준지진하현희",
        "surname": "고권류문배서손송신안양오전한홍황",
    },
}
_FEMALE_SURNAME_ENDINGS = ("ova", "а", "я", "ου", "η")
# Lengthen the surrogate after this many collisions, so a small value space is not exhausted.
ATTEMPTS_PER_LENGTH = 4


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _randomise_character(character: str, rng: Random) -> str:
    """Randomise a digit or letter, preserving script and case. Other characters are unchanged."""
    if character.isdigit():
        return rng.choice(string.digits)
    if not character.isalpha():
        return character
    script = _get_script(character)
    if script in _LETTERS:
        letter = rng.choice("".join(_LETTERS[script]))
        return letter.upper() if character.isupper() else letter
    nearby = map(chr, range(max(ord(character) - 64, 0), ord(character) + 64))
    category = unicodedata.category(character)
    return rng.choice(
        [
            c
            for c in nearby
            if _get_script(c) == script and unicodedata.category(c) == category
        ]
    )


def _randomise_text(value: str, rng: Random) -> str:
    return "".join(_randomise_character(character, rng) for character in value)


def _generate_name(kind: str, value: str, extra_length: int, rng: Random) -> str:
    script = _get_script(value[0])
    if characters := _SYLLABLES.get(script, {}).get(kind):
        return "".join(rng.choices(characters, k=len(value) + extra_length))
    if script not in _LETTERS:
        return _randomise_text(value + value[0] * extra_length, rng)
    if kind == "surname" and value.endswith(_FEMALE_SURNAME_ENDINGS):
        kind = "female_surname"
    suffix = rng.choice(_ENDINGS[script][kind].split())
    n_syllables = max((len(value) - len(suffix)) // 2, 1) + extra_length
    stem = (rng.choice(_LETTERS[script][i % 2]) for i in range(2 * n_syllables + 1))
    return "".join(stem) + suffix


def _generate_ipv4(value: str, any_width: bool, rng: Random) -> str:
    ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    octets = (
        range(1, 255) if any_width else ranges[len(octet)] for octet in value.split(".")
    )
    return ".".join(str(rng.choice(choices)) for choices in octets)


def _generate_number(kind: str, value: str, rng: Random) -> str:
    candidate = _randomise_text(value, rng)
    if kind == "card":
        payload = value[0] + candidate[1:-1]
        return payload + str(-luhn_remainder(payload + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + candidate[4:]):02d}{candidate[4:]}"
    return ("0" if value[0] == "0" else rng.choice("2345678")) + candidate[1:]


def _create_keyed_rng(key: bytes, *parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a deterministic, normalised surrogate of the same kind, gender, script and format.

    Card numbers keep their first digit, IBANs keep their country code, and both get valid check
    digits. Email addresses that share a domain get the same surrogate domain, with the same TLD.
    """
    rng = _create_keyed_rng(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        new_host = _randomise_text(host, _create_keyed_rng(key, "domain", domain))
        return (
            f"{_randomise_text(local_part + '0' * extra_length, rng)}@{new_host}.{tld}"
        )
    if kind == "ipv4":
        return _generate_ipv4(value, extra_length > 0, rng)
    if kind == "ipv6":
        return "".join(c if c == ":" else rng.choice("123456789abcdef") for c in value)
    if kind == "secret":
        return _randomise_text(value + "0" * extra_length, rng)
    if kind in NUMBER_KINDS:
        return _generate_number(kind, value + "0" * extra_length, rng)
    return _generate_name(kind, value, extra_length, rng)


def apply_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators and capitalisation of the original mention to its surrogate."""
    if kind == "secret":
        return surrogate
    if kind in NUMBER_KINDS:
        chars = iter(surrogate)
        surrogate = "".join(
            [next(chars) if c.isalnum() else c for c in original] + list(chars)
        )
    if original.isupper():
        return surrogate.upper()
    pairs = zip_longest(surrogate, original, fillvalue="")
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)
