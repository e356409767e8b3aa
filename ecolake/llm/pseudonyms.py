"""Pseudonyms for personal numbers, dates and addresses within texts.

Each is replaced by another of the same format through a keyed permutation,
so equal values stay equal in all documents and different ones different, and
nobody can turn them back without the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecolake.llm.permutation import feistel, permuted, secret

# What is looked for; each find is then checked, and left alone if not valid.
# A name is tried from its first character only, so long words take no longer than others.
# Repeated groups are bounded (a domain has at most 127 labels) or possessive: Java
# repeats any other group by recursion, and long texts then overflow its stack.
EMAIL = r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){0,125}\.\p{L}{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
ADDRESS_6 = r"(?<![\w:])(?=[0-9A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
DATE = r"(?<![\d.])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\.?\d)"
# Country, two check digits, then groups of four.
IBAN = r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
# United States social security numbers; some areas, groups and serials are never given out.
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
# Ten digits in groups, French pairs of digits, or any number with its country code.
PHONE = (
    r"(?<![\d+])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0[1-9](?:[ .-]\d\d){4}"
    r"|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12})(?!\d)"
)
# An area code with its zero, then one or two groups; may also be the middle of a card.
AREA_PHONE = r"(?<![\d+])0\d{2,4} (?:\d{3,4} \d{3,4}|\d{6,8})(?!\d)"
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# A run of numbers up to the next date or phone number; a card may be part of it.
CARD = rf"(?<!\d)\d(?:(?:[ -](?!{DATE}|{PHONE}))?\d){{12,}}+(?!\d)"
# How cards are written, the most common way first.
CARD_FORMS = [r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}", r"\d{4}[ -]?\d{6}[ -]?\d{4,5}", r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}"]
FOUND = "|".join([EMAIL, IBAN, ADDRESS_6, ADDRESS, DATE, SOCIAL, PHONE, CARD, AREA_PHONE])

FIRST_DAY, DAYS = "1900-01-01", 73_049  # to the end of 2099


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, other characters kept."""

    def put(done: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        rest = F.when(is_digit, F.substring(done["rest"], F.lit(2), F.lit(40))).otherwise(done["rest"])
        return F.struct(F.concat(done["out"], F.when(is_digit, F.substring(done["rest"], 1, 1)).otherwise(c)).alias("out"), rest.alias("rest"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), digits.alias("rest")), put, lambda done: done["out"])


def _permuted_digits(digits: Column, key: str) -> Column:
    """Permute all strings of as many digits, up to 18."""
    half = F.floor(F.length(digits) / 2).cast("int")
    a, b = (F.round(F.pow(F.lit(10.0), n)).cast("long") for n in (half, F.length(digits) - half))
    return F.lpad(feistel(digits.cast("long"), a, b, secret(key)).cast("string"), F.length(digits), "0")


def _check_sum(digits: Column) -> Column:
    """Luhn sum; the last digit counts once, the one before it twice, and so on."""
    numbers = F.transform(F.reverse(F.split(digits, "")), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + F.when(n > 9, n - 9).otherwise(n))


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return (F.length(digits) <= 19) & (_check_sum(digits) % 10 == 0)


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last makes the sum right again."""
    digits = _digits(value)
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), f"{key}:card")
    last = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return _refilled(value, F.concat(body, last.cast("string")))


def _cards(value: Column, key: str) -> Column:
    """The cards in a run of numbers, or else the run if it is one as a whole."""
    # A card next to other numbers must start like one, as their sum is often right too.
    starts = r"(?<!\d)(?=[3-6]|2[2-7])"
    inside = [F.regexp_extract_all(value, F.lit(f"{starts}(?=({form})(?!\\d))"), F.lit(1)) for form in CARD_FORMS]
    cards = F.filter(F.concat(*inside), _is_card)
    replaced = F.aggregate(cards, value, lambda done, card: F.replace(done, card, _card(card, key)))
    return F.when(F.size(cards) > 0, replaced).when(_is_card(value), _card(value, key)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<long>")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, n: total * 256 + n)
    new = feistel(number, F.lit(65536).cast("long"), F.lit(65536).cast("long"), secret(f"{key}:address"))
    dotted = F.concat_ws(".", *[F.shiftright(new, n).bitwiseAND(255).cast("string") for n in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda n: n < 256), dotted).otherwise(value)


def _address_6(value: Column, key: str) -> Column:
    """Each group is permuted among those of its length, so networks stay together."""

    def new(group: Column) -> Column:
        side = F.round(F.pow(F.lit(4.0), F.length(group))).cast("long")
        number = feistel(F.conv(group, 16, 10).cast("long"), side, side, secret(f"{key}:address"))
        return F.when(group == "", "").otherwise(F.lpad(F.lower(F.hex(number)), F.length(group), "0"))

    return F.array_join(F.transform(F.split(value, ":"), new), ":")


def _remainder(account: Column) -> Column:
    """An account number modulo 97, letters counting as 10 to 35."""
    signs = F.filter(F.split(account, ""), lambda c: c != "")
    numbers = F.transform(signs, lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(numbers, F.lit(0), lambda left, n: (left * F.when(n > 9, 100).otherwise(10) + n) % 97)


def _iban(value: Column, key: str) -> Column:
    """The last digits, up to 18, are permuted; the check digits are made right again."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    digits = _digits(account)
    kept = F.greatest(F.length(digits) - 18, F.lit(0))
    body = F.concat(F.substring(digits, F.lit(1), kept), _permuted_digits(F.substring(digits, kept + 1, F.lit(18)), f"{key}:account"))
    check = 98 - _remainder(F.concat(_refilled(account, body), country, F.lit("00")))
    new = _refilled(value, F.concat(F.lpad(check.cast("string"), 2, "0"), body))
    valid = (_remainder(F.concat(account, F.substring(plain, 1, 4))) == 1) & (F.length(digits) >= 6)
    return F.when(valid, new).otherwise(value)


def _social(value: Column, key: str) -> Column:
    """Permuted among all numbers that can be given out: 898 areas, 99 groups, 9,999 serials."""
    area, group, serial = (F.element_at(F.split(value, "-"), i).cast("long") for i in (1, 2, 3))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    new = permuted(number, 898 * 99 * 9999, secret(f"{key}:social"))
    area = F.floor(new / (99 * 9999)) + 1
    parts = [(area + F.when(area >= 666, 1).otherwise(0), 3), (F.floor(new / 9999) % 99 + 1, 2), (new % 9999 + 1, 4)]
    return F.concat_ws("-", *[F.lpad(n.cast("string"), size, "0") for n, size in parts])


def _date(value: Column, key: str) -> Column:
    """Valid dates of 1900 to 2099; with slashes the day comes first if it can."""

    def day_of(form: str) -> Column:
        return F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))

    def moved(form: str) -> Column:
        day = day_of(form)
        new = permuted(day.cast("long"), DAYS, secret(f"{key}:date")).cast("int")
        return F.when(day.between(0, DAYS - 1), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new), form)).otherwise(value)

    slashes = F.when(day_of("dd/MM/yyyy").isNotNull(), moved("dd/MM/yyyy")).otherwise(moved("MM/dd/yyyy"))
    return F.when(value.contains("/"), slashes).when(value.contains("."), moved("dd.MM.yyyy")).otherwise(moved("yyyy-MM-dd"))


def _phone(value: Column, key: str) -> Column:
    """All digits are permuted but those of a country code."""
    digits = _digits(value)
    code = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise("")
    rest = F.substring(digits, F.length(code) + 1, F.lit(18))
    return _refilled(value, F.concat(code, _permuted_digits(rest, f"{key}:phone")))


def _email(value: Column, key: str) -> Column:
    """A name and a domain made of 64-bit keyed hashes; the top-level domain stays."""
    lower, hashed = F.lower(value), secret(f"{key}:email")
    short = lambda part, i: F.lower(F.hex(hashed(F.lit(i), part)))
    name, domain = F.substring_index(lower, "@", 1), F.substring_index(lower, "@", -1)
    return F.concat(F.lit("u"), short(name, 1), F.lit("@h"), short(domain, 2), F.lit("."), F.substring_index(lower, ".", -1))


def pseudonymised(text: Column, key: str) -> Column:
    """Replace all personal values of a text; all else stays as it is.

    Covers e-mail addresses, IPv4 and IPv6 addresses, dates, phone numbers,
    account numbers (IBAN), United States social security numbers, and card
    numbers (13 to 19 digits), also next to other numbers; where a form has
    check digits they must be right, and are right again afterwards.  ``key``
    must be kept secret; the same key gives the same pseudonyms.
    Null stays null.
    """

    def replaced(value: Column) -> Column:
        return (
            F.when(value.contains("@"), _email(value, key))
            .when(value.rlike(f"^{IBAN}$"), _iban(value, key))
            .when(value.contains(":"), _address_6(value, key))
            .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
            .when(value.rlike(f"^{DATE}$"), _date(value, key))
            .when(value.rlike(f"^{SOCIAL}$"), _social(value, key))
            .when(value.rlike(f"^(?:{PHONE}|{AREA_PHONE})$"), _phone(value, key))
            .otherwise(_cards(value, key))
        )

    between = F.split(text, FOUND, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), replaced)
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)
