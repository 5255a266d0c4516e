"""Format-preserving pseudonyms for personal data in text.

Card, account (IBAN), social security and phone numbers, network addresses and dates are
found by pattern and validated. Each is then replaced by another valid value of its format: its digits
pass a keyed Feistel network, which permutes all values of that format. Equal values
get equal pseudonyms in every document, different ones stay different, and nobody can
go back without the key. E-mail addresses get keyed names.

All of it is built from SQL functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}\p{M}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)+"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
CARD = (r"(?<![A-Za-z0-9])(?:4[0-9]{12}|[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
        r"(?![A-Za-z0-9])")
# Ten digits need brackets or marks between them; without, they may count seconds or orders.
PHONE = r"(?<![A-Za-z0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9])"
# National numbers of France (five pairs) and Spain (nine digits in threes, or three and three pairs).
HOME_PHONE = (r"(?<![A-Za-z0-9+.,-])(?:0[1-9]([ .-])[0-9]{2}(?:\1[0-9]{2}){3}|[6-9][0-9]{2}([ .-])[0-9]{3}\2[0-9]{3}"
              r"|[6-9][0-9]{2}([ .-])[0-9]{2}\3[0-9]{2}\3[0-9]{2})(?![A-Za-z0-9]|[.,-][0-9])")
# United States: no area 000, 666 or from 900, no group 00, no serial 0000.
SOCIAL = r"(?<![A-Za-z0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![A-Za-z0-9-])"
ADDRESS_6 = (r"(?<![A-Za-z0-9:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
             r"|(?=[0-9A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![A-Za-z0-9:])")
SHORT_DATE = r"(?<![0-9./-])[0-9]{2}\.[0-9]{2}\.[0-9]{2}(?![0-9]|[./-][0-9])"
# With a plus sign, 8 to 15 digits in any grouping.
WORLD_PHONE = r"(?<![A-Za-z0-9+])\+[0-9](?:[ ./()-]{0,2}[0-9]){7,14}(?![A-Za-z0-9])"
COUNTRY_CODE = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Day or month first.
WRITTEN_DATE = (r"(?<![0-9./-])(?:[0-9]{1,2}\.[0-9]{1,2}\.|[0-9]{1,2}/[0-9]{1,2}/|[0-9]{1,2}-[0-9]{1,2}-)[0-9]{4}"
                r"(?![0-9]|[./-][0-9])")
IBAN_LENGTHS = {15: "NO", 16: "BE", 18: "DK|FO|FI|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|XK|LT|LU", 21: "HR|LV|LI|CH",
                22: "BH|BG|CR|GE|DE|IE|ME|RS|GB|VA", 23: "GI|IL|AE|IQ|TL", 24: "AD|CZ|MD|PK|RO|SA|SK|ES|SE|TN|VG",
                25: "PT|ST|LY", 26: "IS|TR", 27: "FR|GR|IT|MC|SM|MR|BI|DJ", 28: "AL|AZ|BY|CY|DO|SV|GT|HU|LB|PL|NI",
                29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC", 33: "RU"}
IBAN = ("(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
        + ")(?![A-Za-z0-9])")
# Alternatives are tried in this order; groups are numbered through, so the one with groups comes first.
PATTERN = "|".join((HOME_PHONE, EMAIL, ADDRESS, ADDRESS_6, DATE, WRITTEN_DATE, SHORT_DATE, SOCIAL, IBAN, CARD, PHONE, WORLD_PHONE))
# Dates from 1900 to 2099 are permuted among themselves.
FIRST_DAY, DAYS = "1900-01-01", 73049
# Years of two digits stand for 1930 to 2029.
SHORT_FIRST_DAY, SHORT_DAYS = "1930-01-01", 36525


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right checksum."""
    return F.call_function("luhn_check", digits)


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def _number(key: str, *parts: Column) -> Column:
    return F.conv(F.substring(_keyed(key, *parts), 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, *tweak: Column) -> Column:
    """Permute the pairs of numbers below the two sizes: a struct of ``a`` and ``b`` below the same sizes.

    Each value of ``tweak`` gives a permutation of its own.
    """
    def step(s: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, left_size).otherwise(right_size)
        mixed = F.pmod(s["a"] + _number(key, left_size.cast("string"), right_size.cast("string"), i.cast("string"), s["b"].cast("string"), *tweak), size)
        return F.struct(s["b"].alias("a"), mixed.alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    def halves(d: Column) -> Column:
        n = F.length(d)
        cut = F.floor(n / 2).cast("int")
        power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
        mixed = permute(F.substring(d, F.lit(1), cut), F.substring(d, cut + 1, n), power(cut), power(n - cut), key)
        return let(mixed, lambda m: F.concat(F.lpad(m["a"].cast("string"), cut, "0"), F.lpad(m["b"].cast("string"), n - cut, "0")))

    return let(digits, halves)


def fill_digits(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order, and all other characters kept."""
    def step(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s["text"], F.when(digit, F.substring(digits, s["next"], F.lit(1))).otherwise(c)).alias("text"),
                        (s["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step, lambda s: s["text"])


def _card(value: Column, digits: Column, key: str) -> Column:
    """The last digit is the checksum; it follows from the others."""
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return let(body, lambda b: fill_digits(value, F.concat(b, F.array_max(F.transform(
        F.sequence(F.lit(0), F.lit(9)), lambda c: F.when(luhn(F.concat(b, c.cast("string"))), c))).cast("string"))))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    size = F.lit(65536).cast("long")
    return let(permute(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key), lambda m: F.concat_ws(
        ".", *(x.cast("long").cast("string") for h in (m["a"], m["b"]) for x in (F.floor(h / 256), h % 256))))


def _iban_rest(country: Column, check: Column, account: Column) -> Column:
    """The number that an IBAN stands for, modulo 97: 1 if its check digits are right."""
    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + letter) % 97)

    return F.aggregate(F.split(F.concat(account, country, check), ""), F.lit(0), step)


def _iban(value: Column, key: str) -> Column:
    """Country and letters stay; the check digits follow from the rest."""
    def change(plain: Column) -> Column:
        country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
        new = permute_digits(F.regexp_replace(account, "[^0-9]", ""), key)
        filled = let(new, lambda d: F.struct(d.alias("digits"), fill_digits(account, d).alias("account")))
        changed = let(filled, lambda f: fill_digits(value, F.concat(
            F.lpad((98 - _iban_rest(country, F.lit("00"), f["account"])).cast("string"), 2, "0"), f["digits"])))
        return F.when(_iban_rest(country, F.substring(plain, 3, 2), account) == 1, changed).otherwise(value)

    return let(F.replace(value, F.lit(" "), F.lit("")), change)


def _written_date(value: Column, key: str) -> Column:
    """Read with the day first where that gives a date, else with the month first; the result reads the same way."""
    def change(p: Column) -> Column:
        month_first = p[1].cast("int") > 12
        two = lambda x: F.lpad(x, 2, "0")
        iso = F.concat_ws("-", p[2], two(F.when(month_first, p[0]).otherwise(p[1])), two(F.when(month_first, p[1]).otherwise(p[0])))
        short = (F.length(p[0]) == 1) | (F.length(p[1]) == 1)
        mark = F.regexp_extract(value, "[./-]", 0)

        def write(new: Column) -> Column:
            part = lambda at: F.when(short, F.substring(new, at, 2).cast("int").cast("string")).otherwise(F.substring(new, at, 2))
            return F.concat(F.when(month_first, part(6)).otherwise(part(9)), mark,
                            F.when(month_first, part(9)).otherwise(part(6)), mark, F.substring(new, 1, 4))

        return let(iso, lambda d: F.when(F.try_to_date(d, "yyyy-MM-dd").between(FIRST_DAY, "2099-12-31"),
                                         let(_date(d, key, month_first), write)).otherwise(value))

    return let(F.split(value, "[./-]"), change)


def _address_6(value: Column, key: str) -> Column:
    """Each group of hexadecimal digits is permuted by what comes before it, so equal networks stay equal."""
    def group(found: Column, i: Column) -> Column:
        n = F.length(found)
        low = F.pow(F.lit(16), F.floor(n / 2)).cast("long")
        high = F.pow(F.lit(16), n - F.floor(n / 2)).cast("long")
        number = F.conv(found, 16, 10).cast("long")
        before = F.array_join(F.slice(F.split(F.lower(value), ":"), F.lit(1), i), ":")
        new = let(permute(F.floor(number / low), number % low, high, low, key, before), lambda m: m["a"] * low + m["b"])
        return F.when(n == 0, found).otherwise(F.lower(F.lpad(F.hex(new), n, "0")))

    return F.array_join(F.transform(F.split(value, ":"), group), ":")


def _social(value: Column, key: str) -> Column:
    """Valid areas, groups and serial numbers are permuted among themselves."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    mixed = permute(place, serial - 1, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"), key)

    def write(m: Column) -> Column:
        area = F.floor(m["a"] / 99) + 1
        digits = ((area + F.when(area >= 666, 1).otherwise(0), 3), (m["a"] % 99 + 1, 2), (m["b"] + 1, 4))
        return F.concat_ws("-", *(F.lpad(x.cast("string"), n, "0") for x, n in digits))

    return let(mixed, write)


def _short_date(value: Column, key: str) -> Column:
    """Day, month and year of two digits each."""
    def change(p: Column) -> Column:
        day = F.try_to_date(F.concat_ws("-", F.concat(F.when(p[2] < "30", "20").otherwise("19"), p[2]), p[1], p[0]), "yyyy-MM-dd")
        new = lambda d: F.date_format(_move_day(d, key, SHORT_FIRST_DAY, SHORT_DAYS, 192), "dd.MM.yy")
        return let(day, lambda d: F.when(d.isNotNull(), new(d)).otherwise(value))

    return let(F.split(value, r"\."), change)


def _move_day(day: Column, key: str, first_day: str, days: int, side: int, late: Column | None = None) -> Column:
    """Permute until the number is a day of the range again, and where ``late`` one after the 12th of
    its month; 64 steps leave no other outcome in practice."""
    size, first = F.lit(side).cast("long"), F.lit(first_day).cast("date")
    fits = lambda d: d < days
    if late is not None:
        fits = lambda d: (d < days) & (~late | (F.day(F.date_add(first, d.cast("int"))) > 12))
    turn = lambda d: let(permute(F.floor(d / size), d % size, size, size, key), lambda m: m["a"] * size + m["b"])
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), turn(F.date_diff(day, first).cast("long")), lambda d, _: F.when(fits(d), d).otherwise(turn(d)))
    return F.date_add(first, moved.cast("int"))


def _date(value: Column, key: str, late: Column | None = None) -> Column:
    return _move_day(F.to_date(value), key, FIRST_DAY, DAYS, 271, late).cast("string")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself if it isn't a valid value."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.split(value, r"\.")
    n = F.length(digits)
    email = F.concat(F.lit("u"), F.substring(_keyed(secret + "name", F.lower(value)), 1, 12), F.lit("@d"),
                     F.substring(_keyed(secret + "domain", F.lower(F.substring_index(value, "@", -1))), 1, 8), F.lit(".invalid"))
    phone = F.concat(F.substring(digits, F.lit(1), n - 10), permute_digits(F.substring(digits, n - 9, F.lit(10)), secret + "phone"))
    kept = F.when(digits.startswith("0"), 2).otherwise(1)  # what tells the kind of number stays
    home_phone = F.concat(F.substring(digits, F.lit(1), kept), permute_digits(F.substring(digits, kept + 1, n), secret + "phone"))
    world_phone = let(F.length(F.regexp_extract(digits, COUNTRY_CODE, 0)), lambda k: F.concat(
        F.substring(digits, F.lit(1), k), permute_digits(F.substring(digits, k + 1, n), secret + "phone")))
    return (F.when(value.contains("@"), email)
            .when(value.rlike(f"^{ADDRESS}$"), F.when(F.forall(octets, lambda o: o.cast("int") < 256), _address(value, secret + "address")).otherwise(value))
            .when(value.rlike(f"^{DATE}$"), F.when(F.try_to_date(value, "yyyy-MM-dd").between(FIRST_DAY, "2099-12-31"), _date(value, secret + "date")).otherwise(value))
            .when(value.rlike(f"^{WRITTEN_DATE}$"), _written_date(value, secret + "date"))
            .when(value.contains(":"), _address_6(value, secret + "address"))
            .when(value.rlike(f"^{SHORT_DATE}$"), _short_date(value, secret + "date"))
            .when(value.rlike(f"^{SOCIAL}$"), _social(value, secret + "social"))
            .when(value.rlike("^[A-Z]"), _iban(value, secret + "iban"))
            .when(value.startswith("+"), fill_digits(value, world_phone))
            .when(value.rlike(f"^(?:{HOME_PHONE})$"), fill_digits(value, home_phone))
            .when(n >= 14, F.when(luhn(digits), _card(value, digits, secret + "card")).otherwise(value))
            .when(value.rlike(f"^(?:{PHONE})$"), fill_digits(value, phone))
            .when(luhn(digits), _card(value, digits, secret + "card"))
            .otherwise(value))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` by pseudonyms.

    Returns ``docs`` with the new texts and ``n_pseudonyms``, the number of values
    replaced; a column of that name is replaced. Null texts stay null with 0. Numbers that fail their
    checksum or range stay as they are. Whoever holds ``key`` can link new documents to old
    ones, so keep it as safe as the originals. Rows never move between tasks.
    """
    text = F.col(text_col)
    parts = F.struct(F.split(text, PATTERN, -1).alias("between"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("found"))

    def rebuild(p: Column) -> Column:
        return let(F.transform(p["found"], lambda v: pseudonym(v, key)), lambda new: F.struct(
            F.array_join(F.zip_with(p["between"], new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "").alias("text"),
            F.size(F.filter(F.zip_with(p["found"], new, lambda a, b: a != b), lambda x: x)).alias("n")))

    done = F.when(text.rlike("[0-9@]"), let(parts, rebuild)).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))
    # An array of one keeps the optimizer from computing the result once for each column.
    return (docs.drop("n_pseudonyms").withColumn("__new", F.explode(F.array(done)))
            .withColumn(text_col, F.col("__new.text")).withColumn("n_pseudonyms", F.coalesce("__new.n", F.lit(0))).drop("__new"))
