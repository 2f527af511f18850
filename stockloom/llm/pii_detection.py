"""Detect PII in text using regex patterns, checksums and known given names."""

import ipaddress
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Common given names in Latin, Cyrillic and Greek script, by gender.
GIVEN_NAMES = {
    "female": """
        Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Francesca Giulia Isabel
        Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria María Marie Mary
        Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна
        Αικατερίνη Ελένη Μαρία Σοφία
    """,
    "male": """
        Ahmed Andreas Antonio Carlos Charles Daniel David Francisco François Giovanni Hans Jacques
        James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Marco Michael Miguel Mohammed
        Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей
        Γεώργιος Δημήτριος Ιωάννης Νικόλαος
    """,
}
# Honorifics that precede a name, by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа госпожа Κυρία κυρία",
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος",
    "neutral": "Dr Prof",
}
# Common single-character surnames. The given name follows without a space.
CHINESE_SURNAMES = "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫朱胡郭林罗羅郑鄭梁宋"
KOREAN_SURNAMES = "김이박최정강조윤장임"
# Chinese and Korean names followed by an honorific, by the gender it implies.
_CJK_NAME_PATTERNS = {
    "female": re.compile(
        rf"[{CHINESE_SURNAMES}][\u4e00-\u9fff]{{0,2}}?(?=女士|小姐|太太)"
    ),
    "male": re.compile(rf"[{CHINESE_SURNAMES}][\u4e00-\u9fff]{{0,2}}?(?=先生)"),
    "neutral": re.compile(rf"\b[{KOREAN_SURNAMES}][가-힣]{{2}}(?= 씨)"),
}
_CJK_SURNAME_PATTERN = re.compile(f"[{CHINESE_SURNAMES}{KOREAN_SURNAMES}]")

# Only the ``value`` group is replaced. If matches overlap, the earlier pattern takes precedence.
_PII_PATTERNS = [
    (
        "email",
        r"(?<![\w.%+-])(?P<value>[\w.%+-]+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
    ),
    ("secret", r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b"),
    (
        "secret",
        r"""(?i:passw(?:or)?d|secret|token|api_?key) ?[=:] ?["']?(?P<value>[\w+/-]{8,})""",
    ),
    ("iban", r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    (
        "ipv6",
        r"(?<![\w:])(?P<value>(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4})(?![\w:])",
    ),
    (
        "ipv4",
        r"(?<!\w)(?<![0-9]\.)(?P<value>(?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.[0-9])",
    ),
    ("card", r"(?<![\w+])(?<![0-9]\.)(?P<value>[0-9]{13,19})\b"),
    (
        "card",
        r"\b(?P<value>[0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b",
    ),
    ("national_id", r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    (
        "phone",
        r"(?<!\w)(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
    ),
    (
        "phone",
        r"(?<!\w)\+[0-9]{1,3}[ .-]?(?P<value>\([0-9]{1,4}\)(?:[ .-]?[0-9]){5,10})\b",
    ),
    ("phone", r"(?<!\w)\+[0-9]{1,3}[ .-](?P<value>[0-9](?:[ .-]?[0-9]){6,10})\b"),
    ("phone", r"(?<!\w)\+(?:[17]|[0-9]{2})(?P<value>[0-9]{7,12})\b"),
]
NUMBER_KINDS = ("card", "iban", "national_id", "phone")
_WORD_PATTERN = re.compile(r"[^\W\d_]+(?:(?:-|['’](?![sS]\b))[^\W\d_]+)*")


class Mention(NamedTuple):
    """A PII span in a text. Mentions of one entity share ``kind`` and the normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(reversed(digits)))
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalise_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it fails validation."""
    if kind in ("secret", "ipv6") and not any(map(str.isdigit, raw_value)):
        return None
    if kind == "secret":
        return raw_value
    if kind == "ipv4":
        octets = [int(octet) for octet in raw_value.split(".")]
        return ".".join(map(str, octets)) if max(octets) < 256 else None
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    value = (
        "".join(filter(str.isalnum, raw_value)) if kind in NUMBER_KINDS else raw_value
    )
    # A mistyped card number is still PII, so 16-digit numbers skip the Luhn check.
    if kind == "card" and len(value) != 16 and luhn_remainder(value):
        return None
    return None if kind == "iban" and iban_remainder(value) != 1 else value.lower()


def _find_cjk_names(text: str) -> Iterator[Mention]:
    """Yield Chinese and Korean names with an honorific, and other mentions of those full names."""
    if not _CJK_SURNAME_PATTERN.search(text):
        return
    genders, titled_starts = {}, set()
    for gender, pattern in _CJK_NAME_PATTERNS.items():
        for match in pattern.finditer(text):
            genders.setdefault(match[0], gender)
            titled_starts.add(match.start())
    for surname in _CJK_SURNAME_PATTERN.finditer(text):
        start, end = surname.span()
        candidates = (text[end : end + length] for length in (2, 1))
        given = next((name for name in candidates if surname[0] + name in genders), "")
        if given or start in titled_starts:
            yield Mention(start, end, "surname", surname[0])
        if given:
            yield Mention(
                end, end + len(given), f"{genders[surname[0] + given]}_name", given
            )


class PiiDetector:
    """Detects pattern-based PII, and names that have a title or start with a known given name."""

    def __init__(self, given_names: Mapping[str, str] = GIVEN_NAMES) -> None:
        self._formats = [(kind, re.compile(pattern)) for kind, pattern in _PII_PATTERNS]
        self._titles = {
            t: gender for gender, titles in TITLES.items() for t in titles.split()
        }
        self._given = {
            variant: gender
            for gender, names in given_names.items()
            for name in names.split()
            for variant in (name, name.upper())
        }
        prefixes = "|".join(map(re.escape, [*self._titles, *self._given]))
        self._opener = re.compile(rf"(?:{prefixes})\.? ")
        self.trigger = rf"[0-9@]|{self._opener.pattern}|{_CJK_SURNAME_PATTERN.pattern}"

    def mentions(self, text: str) -> list[Mention]:
        """Return non-overlapping mentions in order. Only texts matching ``trigger`` have any."""
        covered, accepted = bytearray(len(text)), []
        for mention in (
            *self._formatted(text),
            *self._names(text),
            *_find_cjk_names(text),
        ):
            if not any(covered[mention.start : mention.end]):
                covered[mention.start : mention.end] = b"\1" * (
                    mention.end - mention.start
                )
                accepted.append(mention)
        return sorted(accepted)

    def _formatted(self, text: str) -> Iterator[Mention]:
        for kind, pattern in self._formats:
            for match in pattern.finditer(text):
                if value := _normalise_value(kind, match["value"]):
                    yield Mention(*match.span("value"), kind, value)

    def _names(self, text: str) -> Iterator[Mention]:
        """Yield every capitalised occurrence of each word identified as part of a name."""
        if not self._opener.search(text):
            return
        words = list(_WORD_PATTERN.finditer(text))
        kinds = {}
        for i, prefix in enumerate(words):
            if prefix[0] in self._titles or prefix[0] in self._given:
                for name, kind in self._name_parts(text, prefix, words[i + 1 : i + 3]):
                    kinds.setdefault(name.lower(), kind)
        for word in words:
            if word[0][0].isupper() and word[0].lower() in kinds:
                yield Mention(*word.span(), kinds[word[0].lower()], word[0].lower())

    def _name_parts(
        self, text: str, prefix: re.Match, next_words: list[re.Match]
    ) -> Iterator[tuple[str, str]]:
        has_title = prefix[0] in self._titles
        parts = [] if has_title else [prefix[0]]
        end = prefix.end()
        for word in next_words:
            is_adjacent = text[end : word.start()] in ((" ",) if parts else (" ", ". "))
            is_name = (
                word[0][0].isupper()
                and len(word[0]) > 1
                and word[0] not in self._titles
            )
            if not (is_adjacent and is_name) or word[0] in parts:
                break
            parts, end = [*parts, word[0]], word.end()
        if end == prefix.end():
            return
        gender = self._titles[prefix[0]] if has_title else self._given[prefix[0]]
        for i, part in enumerate(parts):
            is_given = i < len(parts) - 1 and (i == 0 or part in self._given)
            yield part, (
                f"{self._given.get(part, gender)}_name" if is_given else "surname"
            )
