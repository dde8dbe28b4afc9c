"""Keyed pseudonyms for personal numbers, dates and addresses that keep their format.

All of it is column expressions. A value is read as a whole number below ``a * b``, and a Feistel
network over the two parts permutes those numbers; the result is written back in the value's own
format. Equal values get equal pseudonyms in all documents, different values different ones, and
nobody can turn them back without the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: Stands for the valid cards of a text in the patterns below; matches nothing by itself.
NO_CARD = "(?!)"
PHONE = rf"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-](?!{NO_CARD})\d{{4}}(?!\w)"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)(?![\w/-]|\.\d)"
OTHERS = "|".join((EMAIL, NO_CARD, ADDRESS, DATE, PHONE))
#: 13 to 19 digits in any grouping, up to where another value starts.
CARD = rf"(?<![\w-])\d(?:[ -]?(?!{OTHERS})\d){{12,18}}(?![\w-])"
ANY = f"{OTHERS}|{CARD}"

#: The groupings that cards are printed in. Other numbers may stand next to them.
PRINTED = (
    r"\d{13,19}|\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|\d{4}[ -]?\d{6}[ -]?\d{4,5}",
    r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{3}",
)
BEFORE, AFTER = r"(?<!\w)(?<!(?<!\d)-)", r"(?!\w|-(?!\d))"

#: Days from 1900-01-01 to 2099-12-31, as 17 x 4297.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def permuted(number: Column, a: Column, b: Column, key: str, kind: Column | str) -> Column:
    """The number below ``a * b`` that stands for ``number``; one to one for each key and kind."""

    def step(state: Column, i: Column) -> Column:
        def drawn(part: Column) -> Column:
            mixed = F.concat_ws("|", F.lit(key), F.lit(kind), a, b, i, part)
            return F.conv(F.substring(F.sha2(mixed, 256), 1, 15), 16, 10).cast("long")

        left = F.pmod(state["left"] + F.pmod(drawn(state["right"]), a), a)
        even = F.struct(left.alias("left"), state["right"].alias("right"))
        right = F.pmod(state["right"] + F.pmod(drawn(state["left"]), b), b)
        odd = F.struct(state["left"].alias("left"), right.alias("right"))
        return F.when(i % 2 == 0, even).otherwise(odd)

    number, a, b = number.cast("long"), a.cast("long"), b.cast("long")
    right = F.pmod(number, b)
    start = F.struct(F.round((number - right) / b).cast("long").alias("left"), right.alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["left"] * b + s["right"])


def _power(base: int, n: Column) -> Column:
    return F.round(F.pow(F.lit(float(base)), n)).cast("long")


def _refilled(value: Column, signs: str, new: Column) -> Column:
    """``value`` with its characters out of ``signs``, in turn, replaced by those of ``new``."""
    letters = F.split(value, "")
    places = F.transform(letters, lambda c, i: F.when(c.rlike(signs), i).otherwise(F.lit(-1)))
    used = F.filter(places, lambda i: i >= 0)
    at = lambda i: F.substring(new, F.array_position(used, i).cast("int"), F.lit(1))
    return F.array_join(
        F.transform(letters, lambda c, i: F.when(c.rlike(signs), at(i)).otherwise(c)),
        "",
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn_sum(digits: Column) -> Column:
    """Sum whose last digit is 0 for a valid card number; every second digit from the right counts double."""
    twice = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    digit = lambda d: d.try_cast("int")
    summed = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 1, F.get(twice, digit(d))).otherwise(digit(d)),
    )
    return F.aggregate(summed, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0)))


def _card(value: Column, key: str) -> Column:
    """Another valid card number of the same length and first digit; an invalid number stays."""
    digits = _digits(value)
    n = F.length(digits) - 2
    body = F.substring(digits, F.lit(2), n)
    half = F.floor(n / 2)
    new = permuted(body.cast("long"), _power(10, n - half), _power(10, half), key, "card")
    start = F.concat(F.substring(digits, 1, 1), F.lpad(new.cast("string"), n, F.lit("0")))
    check = F.pmod(-_luhn_sum(F.concat(start, F.lit("0"))), F.lit(10))
    changed = _refilled(value, "[0-9]", F.concat(start, check.cast("string")))
    return F.when(_luhn_sum(digits) % 10 == 0, changed).otherwise(value)


def _values(text: Column) -> Column:
    """The pattern of all values in ``text``: ``ANY``, with the text's valid cards before other readings.

    Digits next to a card could be read as part of it. So each place where a card may start is tried,
    and those whose check digit is right are looked for as they stand.
    """
    starts = [F.regexp_extract_all(text, F.lit(f"{BEFORE}(?=((?:{form}){AFTER}))"), F.lit(1)) for form in PRINTED]
    valid = F.filter(F.array_distinct(F.concat(*starts)), lambda c: _luhn_sum(_digits(c)) % 10 == 0)
    cards = F.concat(F.lit(f"{BEFORE}(?:"), F.array_join(valid, "|"), F.lit(f"){AFTER}"))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}") & (F.size(valid) > 0), F.replace(F.lit(ANY), F.lit(NO_CARD), cards)).otherwise(F.lit(ANY))


def _phone(value: Column, key: str) -> Column:
    """Another number of the same plan.

    An area code or exchange that starts with 2 to 9 becomes another such one, and one that starts with
    0 or 1, which no real number has, stays in that range.
    """
    digits = _digits(value)
    number = F.substring(digits, F.length(digits) - 9, F.lit(10))
    area, exchange, line = (F.substring(number, i, n).cast("long") for i, n in ((1, 3), (4, 3), (7, 4)))
    first = lambda code: F.when(code < 200, 0).otherwise(200)
    codes = lambda code: F.when(code < 200, 200).otherwise(800)
    index = ((area - first(area)) * codes(exchange) + exchange - first(exchange)) * 10000 + line
    half = F.round(F.sqrt(codes(area) * codes(exchange)) * 100).cast("long")
    new = permuted(index, half, half, key, "phone")
    new_line = F.pmod(new, F.lit(10000))
    rest = F.round((new - new_line) / 10000).cast("long")
    new_exchange = F.pmod(rest, codes(exchange))
    new_area = F.round((rest - new_exchange) / codes(exchange)).cast("long")
    country = F.substring(digits, F.lit(1), F.length(digits) - 10)
    parts = (new_area + first(area), 3), (new_exchange + first(exchange), 3), (new_line, 4)
    together = F.concat(country, *(F.lpad(part.cast("string"), n, "0") for part, n in parts))
    return _refilled(value, "[0-9]", together)


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address; four numbers of which one is over 255 stay."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    index = F.aggregate(parts, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    new = permuted(index, F.lit(65536), F.lit(65536), key, "address")
    octets = [F.pmod(F.shiftright(new, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda x: x < 256), F.concat_ws(".", *octets)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day of the years 1900 to 2099 in the same notation; an impossible date stays."""
    first = F.to_date(F.lit(FIRST_DAY))

    def moved(pattern: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        new = permuted(F.datediff(day, first), *map(F.lit, DAYS), key, "date")
        return F.when(day.isNotNull(), F.date_format(F.date_add(first, new.cast("int")), pattern)).otherwise(value)

    dotted = F.when(value.contains("."), moved("dd.MM.yyyy"))
    month_first = F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).isNotNull()
    slashed = F.when(value.contains("/"), F.when(month_first, moved("MM/dd/yyyy")).otherwise(moved("dd/MM/yyyy")))
    return F.coalesce(dotted, slashed, moved("yyyy-MM-dd"))


def _email(value: Column, key: str) -> Column:
    """Another mailbox at the same host: letters and digits before the @ are permuted as base 36.

    Twelve fit a 64-bit number. So the first twelve are permuted, in a way that depends on all others,
    and go to the end, until each had its turn: this is one to one at any length.
    """
    box, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    signs = F.lower(F.regexp_replace(box, "[^A-Za-z0-9]", ""))

    def turn(name: Column, i: Column) -> Column:
        start, rest = F.substring(name, 1, 12), F.substring(name, 13, 64)
        n = F.length(start)
        half = F.floor(n / 2)
        number = F.conv(start, 36, 10).cast("long")
        new = permuted(number, _power(36, n - half), _power(36, half), key, F.concat_ws("|", F.lit("email"), i, rest))
        return F.concat(rest, F.lpad(F.lower(F.conv(new.cast("string"), 10, 36)), n, F.lit("0")))

    new = F.aggregate(F.sequence(F.lit(1), F.ceil(F.length(signs) / 12).cast("int")), signs, turn)
    return F.concat(_refilled(box, "[A-Za-z0-9]", new), F.lit("@"), host)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` matches, or the value itself if it is not valid."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace e-mail addresses, phone and card numbers, IPv4 addresses and dates in every text.

    Returns ``id``, ``text`` and n_replaced. Values that fail validation (the check digit of a card,
    an octet over 255, the 30th of February) stay as they are, and so does all other text. A null
    text stays null, with nothing replaced. Other columns are not read.
    """
    body = F.col("body")
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("body"))
    found = found.select("id", "body", F.when(body.rlike(ANY), _values(body)).alias("values"))
    cut = found.select("id", "body", "values", F.regexp_extract_all(body, F.col("values"), F.lit(0)).alias("old"))
    new = cut.select("id", "body", "values", "old", F.transform("old", lambda v: pseudonym(v, key)).alias("new"))
    between = F.split(body, F.col("values"))
    pairs = F.zip_with(between, F.concat("new", F.array(F.lit(""))), lambda a, b: F.array(a, b))
    joined = F.array_join(F.flatten(pairs), "")
    replaced = F.size(F.filter(F.zip_with("old", "new", lambda a, b: a != b), lambda x: x))
    return new.select(
        F.col("id").alias(id),
        F.when(F.col("old").isNull(), body).otherwise(joined).alias(text),
        F.when(F.col("old").isNull(), 0).otherwise(replaced).cast("long").alias("n_replaced"),
    )
