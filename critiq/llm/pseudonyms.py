"""Personal data replaced by pseudonyms of the same format.

E-mail names, phone, card, bank account and social security numbers, IPv4
addresses and dates are found by pattern, validated, and moved by a keyed Feistel
permutation of all values of their format. The same value gets the same pseudonym in every document, so texts
stay linked, and nobody without the key can tell the original.

Everything is a SQL expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_EMAIL = r"[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++"
_CARD = r"[0-9]{4}(?:(?:[ \-]?[0-9]{4}){2}[ \-]?[0-9]{1,7}|[ \-][0-9]{6}[ \-][0-9]{4,5})"
_PHONE = r"(?:\+[0-9]{1,3}[ .\-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .\-])[0-9]{3}[ .\-][0-9]{4}"
_ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE = rf"{_ISO_DATE}|[0-9]{{4}}[./][0-9]{{1,2}}[./][0-9]{{1,2}}|[0-9]{{1,2}}[./\-][0-9]{{1,2}}[./\-][0-9]{{4}}"
_SOCIAL = r"(?!000|666)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
#: Country codes of phone numbers; all others have three digits.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .\-]?"
#: A plus sign and 8 to 15 digits, but not a date, an address or a card after a plus sign.
_ABROAD = (
    rf"\+(?!(?:{_DATE}|{_ADDRESS}|[0-9]{{4}}(?:[ \-][0-9]{{4}}){{3}})(?![.\-]?[0-9]))"
    r"[1-9](?:[0-9]{7,14}|(?:[ .\-/]?(?:\([0-9]{1,5}\)|[0-9])){6,14})(?!:[0-9])"
)
#: Characters of a bank account number (IBAN) by country.
_ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "GI IL IQ OM SO TL", 24: "AD AE CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "(?=[A-Z]{2}[0-9]{2})(?:%s)" % "|".join(
    f"(?:{'|'.join(names.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in _ACCOUNT_SIZES.items()
)
#: Numbers must not touch other digits or be a part of a longer dotted number; a time may follow a date.
_NUMBER = (
    rf"(?<![0-9A-Za-z]|[0-9][.\-])(?:{_ISO_DATE}(?=[Tt][0-9]{{2}})|"
    rf"(?:{_DATE}|{_ADDRESS}|{_CARD}|{_PHONE}|{_SOCIAL}|{_ABROAD}|{_ACCOUNT})(?![0-9A-Za-z]|[.\-][0-9]))"
)
PATTERN = rf"(?<![A-Za-z0-9._%+\-]){_EMAIL}|{_NUMBER}"

#: Dates move within 28-year blocks, after which weekdays and leap years repeat.
FIRST_YEAR, LAST_YEAR, BLOCK_YEARS = 1901, 2096, 28
#: Days of a block, 21 * 487, as the two halves of the date permutation.
_DAY_HIGH, _DAY_LOW = 21, 487


def _noise(key: str, *parts: Column) -> Column:
    """A keyed 32-bit number that depends on all ``parts``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _letters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))


def _rounds(first: Column, second: Column, step) -> Column:
    """Feistel rounds: swap the halves, then move one by a function of the other."""
    start = F.struct(first.alias("a"), second.alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda half, turn: F.struct(half["b"].alias("a"), step(half["a"], half["b"], turn).alias("b")),
    )


def permute_letters(value: Column, key: str) -> Column:
    """A pseudonym in which each digit stays a digit and each A-Z or a-z letter
    a letter of the same case; other characters keep their places."""

    def moved(half: Column, other: Column, turn: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            shift, code = _noise(key, turn, i, other), F.ascii(c)

            def within(first: str, size: int) -> Column:
                base = ord(first)
                return F.char(F.lit(base) + (code - base + shift) % size)

            return (
                F.when(c.rlike("[0-9]"), within("0", 10))
                .when(c.rlike("[a-z]"), within("a", 26))
                .when(c.rlike("[A-Z]"), within("A", 26))
                .otherwise(c)
            )

        return F.array_join(F.transform(_letters(half), one), "")

    cut = (F.length(value) / 2).cast("int")
    done = _rounds(F.substring(value, F.lit(1), cut), F.substring(value, cut + 1, F.length(value)), moved)
    return F.concat(done["a"], done["b"])


def _luhn_sum(digits: Column) -> Column:
    """Checksum of card digits whose last digit is the check digit."""
    place = F.transform(
        _letters(F.reverse(digits)),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)),
    )
    return F.aggregate(place, F.lit(0), lambda total, x: total + x)


def _card(value: Column, key: str) -> Column:
    """Another card number with a valid check digit; invalid ones stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    valid = F.length(digits).between(13, 19) & (_luhn_sum(digits) % 10 == 0)
    body = permute_letters(F.regexp_replace(value, "[0-9]$", ""), key)
    rest = _luhn_sum(F.concat(F.regexp_replace(body, "[^0-9]", ""), F.lit("0"))) % 10
    return F.when(valid, F.concat(body, ((10 - rest) % 10).cast("string"))).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address; dotted numbers over 255 stay."""
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    high, low = part[0] * 256 + part[1], part[2] * 256 + part[3]
    done = _rounds(high.cast("long"), low.cast("long"), lambda a, b, turn: (a + _noise(key, turn, b)) % 65536)
    bytes_ = [F.floor(done["a"] / 256), done["a"] % 256, F.floor(done["b"] / 256), done["b"] % 256]
    new = F.concat_ws(".", *[b.cast("string") for b in bytes_])
    return F.when(F.forall(part, lambda x: x <= 255), new).otherwise(value)


def _remainder(account: Column) -> Column:
    """An account number modulo 97, with letters as the numbers from 10 to 35."""

    def step(total: Column, c: Column) -> Column:
        return F.when(c <= "9", total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(_letters(F.regexp_replace(account, " ", "")), F.lit(0), step)


def _account(value: Column, key: str) -> Column:
    """Another account number of the country with valid check digits; invalid ones stay."""
    country, rest = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    valid = _remainder(F.concat(rest, F.substring(value, 1, 4))) == 1
    new = permute_letters(rest, key)
    check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    return F.when(valid, F.concat(country, check, new)).otherwise(value)


def _moved_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> Column:
    """Another pair (``a``, ``b``) of numbers below ``sizes``."""

    def step(x: Column, turn: Column) -> Column:
        first = (x["a"] + _noise(key, turn, x["b"])) % sizes[0]
        return F.struct(first.alias("a"), ((x["b"] + _noise(key, -turn, first)) % sizes[1]).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), F.struct(a.alias("a"), b.alias("b")), step)


def _social(value: Column, key: str) -> Column:
    """Another social security number without the parts 000, 666, 00 and 0000."""
    part = F.transform(F.split(value, "-"), lambda x: x.cast("long"))
    area = part[0] - F.when(part[0] > 666, 2).otherwise(1)
    done = _moved_pair(area, (part[1] - 1) * 9999 + part[2] - 1, (998, 99 * 9999), key)
    new = [done["a"] + F.when(done["a"] >= 665, 2).otherwise(1), F.floor(done["b"] / 9999) + 1, done["b"] % 9999 + 1]
    return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in zip(new, (3, 2, 4))])


def _moved_day(day: Column, key: str) -> Column:
    """Another day of the same 28-year block."""
    block = F.floor((F.year(day) - FIRST_YEAR) / BLOCK_YEARS) * BLOCK_YEARS + FIRST_YEAR
    first = F.make_date(block.cast("int"), F.lit(1), F.lit(1))
    at = F.datediff(day, first).cast("long")
    done = _moved_pair(F.floor(at / _DAY_LOW), at % _DAY_LOW, (_DAY_HIGH, _DAY_LOW), key)
    return F.date_add(first, (done["a"] * _DAY_LOW + done["b"]).cast("int"))


def _date(value: Column, key: str) -> Column:
    """Another valid date in the same notation; impossible dates stay.

    Of day and month, the day comes first unless only the other order is valid.
    """
    iso, mark = value.rlike("^[0-9]{4}"), F.regexp_extract(value, r"[./\-]", 0)
    part = F.split(value, r"[./\-]")
    day_first = part[1].cast("int") <= 12
    fields = F.when(iso, part).when(day_first, F.reverse(part)).otherwise(F.array(part[2], part[0], part[1]))
    day = F.try_to_date(F.concat_ws("-", F.transform(fields, lambda x: F.lpad(x, F.greatest(F.length(x), F.lit(2)), F.lit("0")))))
    new = F.split(_moved_day(day, key).cast("string"), "-")
    order = F.when(iso, new).when(day_first, F.reverse(new)).otherwise(F.array(new[1], new[2], new[0]))
    known = F.year(day).between(FIRST_YEAR, LAST_YEAR)
    return F.when(known, F.concat(order[0], mark, order[1], mark, order[2])).otherwise(value)


def _pseudonym(value: Column, key: str) -> Column:
    prefix = F.regexp_extract(value, rf"^(?:{_COUNTRY})?", 0)
    name = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@"), F.concat(permute_letters(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(value.rlike(rf"^(?:{_DATE})$"), _date(value, key))
        .when(value.rlike(rf"^{_ADDRESS}$"), _address(value, key))
        .when(value.rlike(rf"^{_CARD}$"), _card(value, key))
        .when(value.rlike(rf"^{_SOCIAL}$"), _social(value, key))
        .when(value.rlike("^[A-Z]"), _account(value, key))
        .otherwise(F.concat(prefix, permute_letters(F.substring(value, F.length(prefix) + 1, F.length(value)), key)))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, columns unchanged.

    Texts keep their length, except for dates written without leading zeros.
    Null texts stay null, and texts without personal data stay as they are, as do
    numbers that fail validation: card and account numbers with wrong check digits,
    address parts over 255, and dates that do not exist or lie outside 1901 to 2096.
    Phone numbers without a country code are found as 3, 3 and 4 digits only, and
    of national ids only social security numbers written with dashes. IPv6 addresses and
    dates with names of months or two-digit years stay.
    """
    value = F.col(f"`{text}`")
    found = F.regexp_extract_all(value, F.lit(PATTERN), F.lit(0))
    new = F.concat(F.transform(found, lambda v: _pseudonym(v, key)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split(value, PATTERN, -1), new, lambda a, b: F.concat(a, b)), "")
    return docs.withColumn(text, F.when(value.rlike("[0-9@]") & value.rlike(PATTERN), joined).otherwise(value))
