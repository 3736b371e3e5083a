"""Format-preserving pseudonymization of PII.

Each value that passes format validation is replaced with another valid value of that format using a keyed Feistel
permutation. Equal values map to the same pseudonym across documents regardless of punctuation, and distinct values
never collide. No lookup table or shuffle is needed. Anyone with the key can reverse the mapping.
"""

import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from ipaddress import IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pagepulse.llm.batches import map_slices
from pagepulse.llm.feistel import FeistelCipher

MIN_KEY_BYTES = 16
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Month names in English (full and abbreviated), French, Spanish and German.
MONTH_NAMES = (
    "january february march april may june july august september october november december".split(),
    "jan feb mar apr may jun jul aug sep oct nov dec".split(),
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
    "januar februar märz april mai juni juli august september oktober november dezember".split(),
)

_SSN_AREAS = [area for area in range(1, 900) if area != 666]
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_HEX, _NONZERO_HEX = "[0-9a-fA-F]", "[1-9a-fA-F]"
_WORD_PATTERN = r"[^\W\d_]{2,10}"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

_RESULT_SCHEMA = (
    "struct<text:string,spans:array<struct<kind:string,start:int,end:int>>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(
    template: str, chars: Iterable[str], slot_pattern: str = "[0-9]"
) -> str:
    """Replace each match of ``slot_pattern`` with the next character, preserving the template's punctuation."""
    replacements = iter(chars)
    return re.sub(slot_pattern, lambda _: next(replacements), template)


def _permute(cipher: FeistelCipher, text: str, tweak: str) -> str:
    """Apply the cipher to a string, preserving each position's character class (digit, lowercase or uppercase)."""
    return "".join(
        cipher.choices(text, [_CHAR_TO_CLASS.get(char, char) for char in text], tweak)
    )


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _iban_remainder(country: str, check_digits: str, account: str) -> int:
    return (
        int("".join(str(int(char, 36)) for char in account + country + check_digits))
        % 97
    )


def _pseudonymize_email(cipher: FeistelCipher, value: str) -> str:
    """Pseudonymize the local part case-insensitively, preserving its casing and the domain."""
    local_part, domain = value.split("@")
    normalized = [
        char.lower() if char.lower() in _CHAR_TO_CLASS else char for char in local_part
    ]
    pseudonym = _permute(cipher, "".join(normalized), f"email {domain.lower()}")
    recased = "".join(
        new if old == lower else new.upper()
        for old, lower, new in zip(local_part, normalized, pseudonym)
    )
    return f"{recased}@{domain}"


def _pseudonymize_iban(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    compact = value.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if (
        not "02" <= check_digits <= "98"
        or _iban_remainder(country, check_digits, account) != 1
    ):
        return None
    pseudonym = _permute(cipher, account, f"iban {country}")
    return _fill_template(
        value,
        f"{country}{98 - _iban_remainder(country, '00', pseudonym):02}{pseudonym}",
        "[0-9A-Z]",
    )


def _pseudonymize_account(cipher: FeistelCipher, value: str) -> str:
    """Pseudonymize an account number, preserving the first digit (the card network) and the Luhn remainder."""
    digits = _extract_digits(value)
    payload = digits[0] + _permute(
        cipher, digits[1:-1], f"account {digits[0]} {_luhn_remainder(digits)}"
    )
    return _fill_template(
        value,
        payload + str((_luhn_remainder(digits) - _luhn_remainder(payload + "0")) % 10),
    )


def _pseudonymize_card(cipher: FeistelCipher, value: str) -> str | None:
    return (
        None
        if _luhn_remainder(_extract_digits(value))
        else _pseudonymize_account(cipher, value)
    )


def _pseudonymize_ssn(cipher: FeistelCipher, value: str) -> str | None:
    parts = [int(part) for part in value.split("-")]
    domains = [_SSN_AREAS, range(1, 100), range(1, 10_000)]
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, domains, "ssn"))


def _pseudonymize_phone(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize the last ten digits, so a number maps consistently with or without its prefix.

    The first digit after a plus sign is always preserved.
    """
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = max(len(digits) - 10, int(value.startswith("+")))
    return _fill_template(
        value,
        digits[:prefix_length] + _permute(cipher, digits[prefix_length:], "phone"),
    )


def _pseudonymize_ipv4(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    numbers = [int(octet) for octet in octets]
    domains = [_OCTETS_BY_DIGITS[len(octet)] for octet in octets]
    if not all(number in domain for number, domain in zip(numbers, domains)):
        return None
    return ".".join(map(str, cipher.choices(numbers, domains, "ipv4")))


def _pseudonymize_hex_address(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize the nonzero hex digits, so an address maps consistently however it is abbreviated.

    Returns None if those digits are all letters, since the value may be an ordinary word.
    """
    hex_digits = re.findall(_NONZERO_HEX, value)
    if not any(char.isdigit() for char in hex_digits):
        return None
    domains = [
        "123456789" if char.isdigit() else "abcdef" if char.islower() else "ABCDEF"
        for char in hex_digits
    ]
    return _fill_template(
        value, cipher.choices(hex_digits, domains, "hex address"), _NONZERO_HEX
    )


def _pseudonymize_ipv6(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group, which identifies the network type."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    pseudonym = _pseudonymize_hex_address(cipher, value[4:])
    return pseudonym and value[:4] + pseudonym


def _pseudonymize_numeric_date(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize a numeric date, preserving its format.

    Unless the year comes first, the date is parsed as day-first if it uses dots or its first field exceeds 12,
    and as month-first otherwise.
    """
    parts = re.split("[-./]", value)
    separator = re.search("[-./]", value)[0]
    if len(parts[0]) == 4:
        fields = ("year", "month", "day")
    elif separator == "." or int(parts[0]) > 12:
        fields = ("day", "month", "year")
    else:
        fields = ("month", "day", "year")
    pseudonym = _permute_date(cipher, **dict(zip(fields, map(int, parts))))
    return pseudonym and separator.join(
        str(getattr(pseudonym, field)).zfill(len(part))
        for field, part in zip(fields, parts)
    )


def _pseudonymize_written_date(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize a date with a month name, preserving the name's language and case.

    A name shared by several languages is treated as German if it follows a day written with a dot.
    """
    languages = reversed(MONTH_NAMES) if re.match(r"[0-9]+\.", value) else MONTH_NAMES
    words = re.findall(_WORD_PATTERN, value)
    month, names = next(
        (
            (word, names)
            for names in languages
            for word in words
            if word.lower() in names
        ),
        ("", []),
    )
    day, year = re.findall("[0-9]+", value)
    pseudonym = month and _permute_date(
        cipher, year=int(year), month=names.index(month.lower()) + 1, day=int(day)
    )
    if not pseudonym:
        return None

    def replace_token(token: re.Match) -> str:
        if token[0] == month:
            return _match_case(month, names[pseudonym.month - 1])
        if token[0].lower() in ("st", "nd", "rd", "th"):
            return _match_case(token[0], _ORDINAL_SUFFIXES.get(pseudonym.day, "th"))
        if token[0].lower() == "er":
            return token[0] if pseudonym.day == 1 else ""
        return {day: str(pseudonym.day).zfill(len(day)), year: str(pseudonym.year)}.get(
            token[0], token[0]
        )

    return re.sub(f"[0-9]+|{_WORD_PATTERN}", replace_token, value)


def _match_case(reference: str, word: str) -> str:
    return (
        word.upper()
        if reference.isupper()
        else word.capitalize() if reference[0].isupper() else word
    )


def _permute_date(cipher: FeistelCipher, **fields: int) -> date | None:
    """Return the pseudonym for ``year``, ``month`` and ``day``, or None if the date is invalid or out of range."""
    try:
        original = date(**fields)
        index = DATE_ORDINALS.index(original.toordinal())
    except ValueError:
        return None
    while True:
        index = cipher.number(index, len(DATE_ORDINALS), "date")
        pseudonym = date.fromordinal(DATE_ORDINALS[index])
        if _date_format_class(pseudonym) == _date_format_class(original):
            return pseudonym


def _date_format_class(value: date) -> tuple[bool, bool, bool]:
    """Return what a pseudonym must preserve to fit any date format: field widths and whether the day exceeds 12."""
    return value.month < 10, value.day < 10, value.day > 12


_LONG_NUMBER_PATTERN = (
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
)
_DATE_PATTERN = r"(?a:\d{4}-\d\d?-\d\d?|\d\d?-\d\d?-\d{4})"
_MONTH_PATTERN = "|".join(name for names in MONTH_NAMES for name in names)
_AFTER_DAY_PATTERN = rf"(?i:(?:st|nd|rd|th|er|\.)?[ -](?:of |de )?(?:{_MONTH_PATTERN})[.,]?[ -](?:del? )?[0-9]{{4}})"
_WRITTEN_DATE_PATTERN = rf"[0-9][0-9]?{_AFTER_DAY_PATTERN}|{_WORD_PATTERN}\.? [0-9][0-9]?(?i:st|nd|rd|th)?,? [0-9]{{4}}"
# Prevent a number with space-separated groups from consuming the start of a following date or address.
_LAST_GROUP_LOOKAHEAD = (
    f"(?![/:-][0-9]|::|[:-]{_HEX}{{1,4}}[:-]|(?<![0-9]{{3}}){_AFTER_DAY_PATTERN})"
)
# Maps each PII kind to its regex and pseudonymizer, which returns None for invalid values. The first valid match wins.
PII_FORMATS: dict[str, tuple[str, Callable[[FeistelCipher, str], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?"
        + _LAST_GROUP_LOOKAHEAD
        + ")",
        _pseudonymize_iban,
    ),
    "card": (_LONG_NUMBER_PATTERN, _pseudonymize_card),
    "account": (_LONG_NUMBER_PATTERN, _pseudonymize_account),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    "ipv6": (
        f"(?:[23]{_HEX}{{3}}|[fF][cdCD]{_HEX}{{2}}|[fF][eE]80)(?:::?{_HEX}{{1,4}}){{1,7}}",
        _pseudonymize_ipv6,
    ),
    "mac": (
        f"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
        _pseudonymize_hex_address,
    ),
    "date": (
        "|".join(_DATE_PATTERN.replace("-", f"[{separator}]") for separator in "-./"),
        _pseudonymize_numeric_date,
    ),
    "ipv4": (r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}", _pseudonymize_ipv4),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ ()-]{0,2}[0-9]){7,14}" + _LAST_GROUP_LOOKAHEAD,
        _pseudonymize_phone,
    ),
    "written_date": (_WRITTEN_DATE_PATTERN, _pseudonymize_written_date),
}

# A match must not be part of a longer word or dotted number, but a date may be directly followed by a time.
_START = r"(?<!\w)(?<![0-9]\.)"
_END = r"(?!(?!T[0-9]{2}:)\w|\.[0-9])"
_PATTERNS_BY_KIND = {
    kind: re.compile(pattern) for kind, (pattern, _) in PII_FORMATS.items()
}
_CANDIDATE_PATTERN = re.compile(
    f"{_START}(?:{'|'.join(dict.fromkeys(pattern for pattern, _ in PII_FORMATS.values()))}){_END}"
)
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(text: Column, key: bytes) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replacement ``spans`` (``kind``, ``start``, ``end``).

    Spans are end-exclusive code point ranges in the output text. Only dates with a month name can change length.
    A long number that fails the card checksum is still replaced, as an account number. Other invalid values are
    left unchanged. Null and empty texts are returned as is, with no spans. Rows are processed independently, so
    duplicates and other columns do not affect the result.
    """
    return _replace_pii(text, key, inverse=False)


def depseudonymize(text: Column, key: bytes) -> Column:
    """Restore text that was pseudonymized with the same key.

    A date with a month name is restored to the same day, but its formatting may differ if the pseudonym is
    ambiguous: "May" does not show that the month was abbreviated, nor "7 mars" that the day was written "1er".
    """
    return _replace_pii(text, key, inverse=True).text


def _replace_pii(text: Column, key: bytes, inverse: bool) -> Column:
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes.")
    cipher = FeistelCipher(key, inverse)

    def process_slice(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        results = [
            _rewrite(text, cipher) if is_candidate else (text, [])
            for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
        ]
        rewritten, spans = zip(*results)
        return pa.StructArray.from_arrays(
            [pa.array(rewritten, pa.string()), pa.array(spans, _SPANS_TYPE)],
            ["text", "spans"],
        )

    return map_slices(text, process_slice, _RESULT_SCHEMA)


def _rewrite(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    chunks = []
    spans = []
    copy_pos = 0
    search_pos = 0
    output_length = 0
    while match := _CANDIDATE_PATTERN.search(text, search_pos):
        search_pos = match.start() + 1
        if replacement := _pseudonymize_candidate(match[0], cipher):
            kind, value, pseudonym = replacement
            chunks += [text[copy_pos : match.start()], pseudonym]
            output_length += match.start() - copy_pos + len(pseudonym)
            copy_pos = search_pos = match.start() + len(value)
            spans.append((kind, output_length - len(pseudonym), output_length))
    return "".join([*chunks, text[copy_pos:]]), spans


def _pseudonymize_candidate(
    candidate: str, cipher: FeistelCipher
) -> tuple[str, str, str] | None:
    """Return the kind, text and pseudonym of the candidate's longest valid prefix, as the regex may overmatch."""
    while candidate:
        for kind, (_, pseudonymizer) in PII_FORMATS.items():
            if _PATTERNS_BY_KIND[kind].fullmatch(candidate) and (
                pseudonym := pseudonymizer(cipher, candidate)
            ):
                return kind, candidate, pseudonym
        candidate = candidate.rpartition(" ")[0]
    return None
