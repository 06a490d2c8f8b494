"""Personal data replaced by invented values of the same kind.

A value is replaced by a keyed permutation of its digits and letters.  Equal values always get
the same surrogate, in every document, and different values of one format never share one,
because each step can be undone.  Digits stay digits, vowels stay vowels, and letters keep
their case and script; a result that is not valid for its kind is permuted again.  Given names
are exchanged within a list of one gender and script.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.base import to_arrow
from quarry.sources import read_table

#: Letters and digits that may stand for one another.
ALPHABETS = ("0123456789", "aeiou", "bcdf", "ghjklmnpqrstvwxyz", "аеиоу", "бвгджзклмнпрстфхцчшщ")
HEXADECIMAL = ("0123456789", "abcdef")
#: Given names by gender and script.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "William", "David", "Thomas", "Peter", "Hans", "Pierre", "Carlos", "Luis"),
    ("Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Susan", "Sarah", "Anna", "Julia", "Claire", "Carmen", "Lucia"),
    ("Иван", "Сергей", "Андрей", "Дмитрий", "Николай"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья"),
)
#: Length of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC",
}
#: Repetitions are bounded but for secrets and keys, whose values are read once.  Of two kinds
#: that start at the same place the first one counts.
PATTERNS = {
    kind: re.compile(pattern)
    for kind, pattern in {
        "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>(?:(?!-----BEGIN)[\s\S]){16,}?)-----END",
        "access_key": r"\b(?:A[KS]IA[0-9A-Z]{16}\b|(?:gh[opsru]_|github_pat_|glpat-|sk_live_|sk-|xox[abprs]-|AIza)[\w-]{16,255})",
        "secret": r"(?i:(?P<word>pass(?:word|wd|phrase)?|pwd)|secret|token|(?:api|access|private|secret|auth|account)[_-]?key)[\"']?"
        r"(?: {0,3}(?:=>|:=|[=:]) {0,3})(?:\"(?P<double>[^\"\n]{4,})\"|'(?P<single>[^'\n]{4,})'"
        # Without quotes, a word without digits is a value only after one for a password.
        r"|(?(word)|(?=[^\s\"'<>,;\d]*+\d))(?P<bare>[^\s\"'<>,;]{4,}))",
        "email": r"(?<![\w.+-])[\w.+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,6}[A-Za-z]{2,24}",
        "iban": r"\b(?:" + "|".join(rf"(?:{c})\d\d(?: ?[0-9A-Z]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items()) + r")(?!\w)",
        "address6": r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}(?:(?:\d{1,3}\.){3}\d{1,3}|[0-9A-Fa-f]{1,4}|(?<=::))(?!\w|:[\w:]|\.\d)",
        "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
        "card": r"(?<![\d.])(?:\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|3\d{3}(?P<wide>[ -]?)\d{6}(?P=wide)\d{4,5}"
        r"|4\d{12}|[456]\d{16,18})(?!\d)",
        "social_security": r"(?<![\w-])\d{3}(?P<dash>[ -])\d\d(?P=dash)\d{4}(?![\w-])",
        "insurance": r"\b[A-Z]{2} ?\d\d ?\d\d ?\d\d ?[A-D]\b",
        "identity": r"\b(?:\d{8}|[XYZ]-?\d{7})-?[A-Z]\b",
        "register": r"(?<![\w.+-])[12] ?\d\d ?[01]\d ?\d[\dAB] ?\d{3} ?\d{3} ?\d\d(?![\w-])",
        "tax": r"(?<![\w.+-])[1-9]\d ?\d{3} ?\d{3} ?\d{3}(?![\w-])",
        "phone": r"(?:\+\d{1,3}[ -]?)?\(\d{3}\)[ -]?\d{3}[ .-]\d{4}(?!\d)"
        r"|(?<![\w+])\+(?:1(?:[ ./()-]{0,2}\d){10}|[2-9](?:[ ./()-]{0,2}\d){7,14})(?!\d)"
        r"|(?<![\w.,:+/-])(?:(?:1[ .-])?\d{3}(?P<mark>[ .-])\d{3}(?P=mark)\d{4}"
        r"|\(?0\d{1,4}\)?[ ./-]{1,3}\d{2,8}(?:[ .-]\d{2,8}){0,4})(?![\w-]|[.,]\d)",
        "name": r"\b(?:" + "|".join(n for names in GIVEN_NAMES for n in names) + r") [A-ZÀ-ÞА-Я][a-zß-ÿа-я]{2,30}\b",
    }.items()
}
#: What a text must hold for values of some kinds to be in it.
SIGNS = (
    (re.compile(r"\d\d").search, ("iban", "card", "social_security", "insurance", "identity", "register", "tax", "phone")),
    (re.compile(r"\d\.\d").search, ("address",)),
    (re.compile(r":[0-9A-Fa-f]{0,4}:").search, ("address6",)),
    (lambda text: "@" in text, ("email",)),
    (lambda text: "PRIVATE KEY" in text, ("private_key",)),
    (re.compile(r"A[KS]IA|gh[opsru]_|github_pat_|glpat-|sk_live_|sk-|xox[abprs]-|AIza").search, ("access_key",)),
    (lambda text: "=" in text or ":" in text, ("secret",)),
    (lambda text: any(f"{name} " in text for names in GIVEN_NAMES for name in names), ("name",)),
)
#: What stays of a phone number: the country code and the 0 before an area code.
DIALLED = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ ./-]?(?:\(0\))?|\(?0|1[ .-]|"
)
ISSUER = re.compile(r"A[KS]IA|AIza|github_pat_|sk_live_|[a-z]+[_-]")
#: Kinds of which only the pattern's named group is replaced.
PARTS = ("private_key", "secret")
#: Last letters of Spanish identity numbers.
LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


@lru_cache(maxsize=None)
def letters_like(c: str) -> str:
    """Letters or digits of the same case that share a block of 128 characters with ``c``, and so
    its script; they stand for those of scripts without an alphabet above."""

    def kind(c: str) -> tuple[bool, bool, bool]:
        return c.isupper(), c.islower(), c.isdigit()

    start = ord(c) & ~127
    return "".join(x for x in map(chr, range(start, start + 128)) if x.isalnum() and kind(x) == kind(c))


def permuted(value: str, key: bytes, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """A keyed one-to-one change of the letters and digits of ``value``; the rest stays.  No
    value with a letter or digit stays as it is: a keyed shuffle is made, the result counted
    up by one, and the shuffle undone.  Repeated, it passes through all values of the format."""
    places = []
    for i, c in enumerate(value):
        low = c.lower()
        alphabet = next((a for a in alphabets if low in a), None)
        if alphabet is None and alphabets is ALPHABETS and c.isalnum():
            alphabet, low = letters_like(c), c
        if alphabet and len(alphabet) > 1:
            places.append((i, alphabet, alphabet.index(low)))
    if not places:
        return value
    numbers, sizes = [at for _, _, at in places], [len(alphabet) for _, alphabet, _ in places]
    shape = key + "".join(alphabet[0] for _, alphabet, _ in places).encode()

    def shuffle(turns: range, sign: int) -> None:
        for turn in turns:
            fixed = bytes(numbers[(turn + 1) % 2 :: 2])
            stream = hashlib.shake_256(shape + bytes([turn]) + fixed).digest(2 * len(places) + 2)
            for i in range(turn % 2, len(places), 2):
                numbers[i] = (numbers[i] + sign * int.from_bytes(stream[2 * i : 2 * i + 2], "little")) % sizes[i]

    shuffle(range(4), 1)
    for i, size in enumerate(sizes):  # the next number, with carry
        numbers[i] = (numbers[i] + 1) % size
        if numbers[i]:
            break
    shuffle(range(3, -1, -1), -1)
    out = list(value)
    for (i, alphabet, _), at in zip(places, numbers):
        out[i] = alphabet[at].upper() if value[i].isupper() else alphabet[at]
    return "".join(out)


def luhn(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(digits[::2]) % 10 == sum(2 * d - 9 * (d > 4) for d in digits[1::2]) * 9 % 10


def octets(value: str) -> bool:
    return all(int(x) < 256 and str(int(x)) == x for x in value.split("."))


def digits(value: str) -> str:
    return "".join(c for c in value if c.isdigit())


def remainder(value: str) -> int:
    """An account number's remainder by 97, which is 1 if its check digits are right."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def address6(value: str) -> bool:
    """Whether this is an IPv6 address; without any digit it is more likely a name in code."""
    try:
        return bool(digits(value)) and bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def social_security(value: str) -> bool:
    area, group, serial = re.split("[ -]", value)
    return area not in ("000", "666") and group != "00" and serial != "0000" and (area < "900" or group >= "50")


def insurance(value: str) -> bool:
    pair = value[:2]
    return not set(pair) & set("DFIQUV") and pair[1] != "O" and pair not in ("BG", "GB", "KN", "NK", "NT", "TN", "ZZ")


def identity_letter(value: str) -> str:
    """The last letter of a Spanish identity number, from what is before it."""
    return LETTERS[int(digits(value.translate(str.maketrans("XYZ", "012")))) % 23]


def register_key(value: str) -> str:
    """The last two digits of a French register number, from what is before them."""
    return f"{97 - int(value.replace(' ', '').replace('2A', '19').replace('2B', '18')) % 97:02}"


def born(value: str) -> bool:
    """Whether a register number without its first digit has a month."""
    return 1 <= int(digits(value)[2:4]) <= 12


def tax_digit(value: str) -> str:
    """The last digit of a German tax number, from the ten before it."""
    product = 10
    for c in digits(value):
        product = ((product + int(c)) % 10 or 10) * 2 % 11
    return str((11 - product) % 10)


def one_repeats(value: str) -> bool:
    """Whether the first ten digits of a tax number hold one digit two or three times, others once."""
    counts = sorted(Counter(digits(value)).values())
    return value[0] != "0" and counts[-1] in (2, 3) and counts[-2] == 1


#: Kinds whose values must pass a test besides their pattern.
VALID = {
    "iban": lambda value: remainder(value) == 1,
    "address6": address6,
    "card": lambda value: len(digits(value)) == 16 or luhn(value),
    "social_security": social_security,
    "insurance": insurance,
    "identity": lambda value: identity_letter(value[:-1]) == value[-1],
    "register": lambda value: born(value[1:]) and value[-2:] == register_key(value[:-2]),
    "tax": lambda value: one_repeats(value[:-1]) and tax_digit(value[:-1]) == value[-1],
    "phone": lambda value: 9 <= len(digits(value)) <= 15 or value[0] == "+",
}


def until(value: str, key: bytes, same: Callable[[str], bool], alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Permute until ``same`` holds for the result as it does for ``value``, which keeps the
    change one-to-one."""
    wanted, value = same(value), permuted(value, key, alphabets)
    while same(value) != wanted:
        value = permuted(value, key, alphabets)
    return value


def surrogate(kind: str, value: str, key: bytes) -> str:
    key += kind.encode()
    if kind == "card":
        issuer = "" if len(digits(value)) == 16 else value[:2]
        return issuer + until(value[len(issuer) :], key, lambda rest: luhn(issuer + rest))
    if kind == "address":
        return until(value, key, octets)
    if kind == "address6":
        return until(value, key, address6, HEXADECIMAL)
    if kind == "iban":
        account = permuted(value[4:], key)
        return f"{value[:2]}{98 - remainder(value[:2] + '00' + account):02}{account}"
    if kind in ("social_security", "insurance"):
        return until(value, key, lambda v: VALID[kind](v) and bool(PATTERNS[kind].fullmatch(v)))
    if kind == "identity":
        first = value[0] if value[0] in "XYZ" else ""
        number = first + permuted(value[len(first) : -1], key)
        return number + identity_letter(number)
    if kind == "register":
        number = value[0] + until(value[1:-2], key, born, ALPHABETS[:1])
        return number + register_key(number)
    if kind == "tax":
        number = until(value[:-1], key, one_repeats)
        return number + tax_digit(number)
    if kind == "phone":
        at = DIALLED.match(value).end()
        return value[:at] + permuted(value[at:], key)
    if kind == "access_key":
        at = ISSUER.match(value).end()
        return value[:at] + permuted(value[at:], key)
    if kind == "email":
        domain, _, top = value.rpartition(".")
        person, _, host = domain.partition("@")
        return f"{permuted(person, key)}@{permuted(host, key)}.{top}"
    if kind == "name":
        given, family = value.split(" ")
        names = next(names for names in GIVEN_NAMES if given in names)
        ring = sorted(names, key=lambda n: hashlib.sha256(key + n.encode()).digest())
        return f"{ring[(ring.index(given) + 1) % len(ring)]} {permuted(family, key)}"
    return permuted(value, key)


def place(kind: str, found: re.Match) -> tuple[int, int]:
    """Start and end of what is replaced."""
    return found.span(found.lastgroup if kind in PARTS else 0)


def find_values(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all values from left to right."""
    kinds = {kind for sign, some in SIGNS if sign(text) for kind in some}
    ahead = {kind: found for kind in PATTERNS if kind in kinds and (found := PATTERNS[kind].search(text))}
    while ahead:
        kind = min(ahead, key=lambda k: place(k, ahead[k])[0])
        start, end = place(kind, ahead[kind])
        if kind not in VALID or VALID[kind](text[start:end]):
            yield kind, start, end
            behind, at = [k for k in ahead if place(k, ahead[k])[0] < end], end
        else:
            behind, at = [kind], start + 1
        for k in behind:
            ahead[k] = PATTERNS[k].search(text, at)
        ahead = {k: found for k, found in ahead.items() if found}


def replace_all(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and how many values were replaced.  A family name that was found
    with a given name is also replaced where it stands alone."""
    values = list(find_values(text or ""))
    if not values:
        return text, 0
    families = {text[start:end].split(" ")[1] for kind, start, end in values if kind == "name"}
    alone = re.compile(rf"\b(?:{'|'.join(sorted(families))})\b") if families else None
    n = len(values)

    def between(part: str) -> str:
        nonlocal n
        if alone:
            part, more = alone.subn(lambda found: permuted(found[0], key + b"name"), part)
            n += more
        return part

    out, at = [], 0
    for kind, start, end in values:
        out += [between(text[at:start]), surrogate(kind, text[start:end], key)]
        at = end
    return "".join([*out, between(text[at:])]), n


def with_surrogates(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; NULL and empty texts stay.  ``key`` is the
    secret that fixes the replacements, and must not be empty.  ``count`` names a column for
    their number, in place of one of that name."""
    if not key:
        raise ValueError("surrogates need a secret key")
    if count:
        docs = docs.drop(count)
    fields = docs.limit(0).selectExpr("*", f"0L as `{count}`").schema if count else docs.schema
    schema, secret, at = to_arrow(fields), key.encode(), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [replace_all(text, secret) for text in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([text for text, _ in done], schema.field(at).type)
            if count:
                columns.append(pa.array([n for _, n in done], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, fields)


def session_key(spark: SparkSession) -> str:
    """The key in ``quarry.surrogate.key``.  Without one a new random key is made, so nobody can
    undo the replacements, and the next run makes others."""
    return spark.conf.get("quarry.surrogate.key", None) or secrets.token_hex(32)


def run_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` with surrogates, under the session's key."""
    return with_surrogates(read_table(spark, folder, "documents"), session_key(spark), "n_replaced")
