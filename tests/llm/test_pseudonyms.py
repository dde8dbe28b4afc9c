"""Pseudonyms keep format and validity. All personal data below is made up for the tests."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from emporium.llm.pseudonyms import permuted, pseudonymised

CARD, PHONE, ADDRESS = "4539578763621486", "+1 (212) 555-0147", "192.0.2.77"


def changed(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int").repartition(2)
    return [tuple(r) for r in pseudonymised(docs, key).orderBy("doc_id").select("text", "n_replaced").collect()]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_values_are_replaced_within_their_format(spark):
    text = f"Card {CARD[:4]} {CARD[4:8]}-{CARD[8:]}, call {PHONE}; from {ADDRESS} on 2024-02-29 or 28.02.1999. Mail jo.doe42@example.org!"
    (new, n), (again, _) = changed(spark, [text, f"again {CARD} 212-555-0147"])
    assert n == 6
    form = r"Card (\d{4} \d{4}-\d{8}), call (\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}); from ([\d.]+) on ([\d-]+) or (\d\d\.\d\d\.\d{4})\. Mail ([a-z0-9]{2}\.[a-z0-9]{5})@example\.org!"
    card, phone, address, iso, dotted, _ = re.fullmatch(form, new).groups()
    digits = re.sub(r"\D", "", card)
    assert luhn(digits) and digits != CARD
    assert all(int(x) < 256 for x in address.split(".")) and len(address.split(".")) == 4
    assert date.fromisoformat(iso) and date(*map(int, reversed(dotted.split("."))))
    assert again == f"again {digits} {re.sub(r'[^0-9]', '', phone)[1:4]}-{re.sub(r'[^0-9]', '', phone)[4:7]}-{phone[-4:]}"
    assert changed(spark, [text], "other")[0][0] != new


def test_phone_numbers_with_any_area_code(spark):
    numbers = ["+1 (017) 555-7713", "(212) 055-0147", "117-155-0100", "000 000 0000", "999.999.9999"]
    forms = [r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}", r"\([2-9]\d\d\) [01]\d\d-\d{4}", r"[01]\d\d-[01]\d\d-\d{4}", r"[01]\d\d [01]\d\d \d{4}", r"[2-9]\d\d\.[2-9]\d\d\.\d{4}"]
    for old, form, (new, n) in zip(numbers, forms, changed(spark, numbers), strict=True):
        assert n == 1 and new != old and re.fullmatch(form, new)


def test_cards_next_to_other_numbers(spark):
    spaced = "4539 5787 6362 1486"
    texts = [f"{CARD} 12/27", f"{spaced} 123", f"Flat 7 {CARD}", f"{CARD} {CARD}", f"7 {spaced}-123", "10 3782 822463 10005 99", f"212 555 {spaced}"]
    texts += [f"{CARD} {ADDRESS}", f"1234567890123 {ADDRESS}", "1234567890 212 555 0147", f"{CARD} 2024-02-29", "453 957876362 1486"]
    (alone, _), (apart, _), (address, _), *found = changed(spark, [CARD, spaced, ADDRESS, *texts])
    want = [f"{alone} 12/27", f"{apart} 123", f"Flat 7 {alone}", f"{alone} {alone}", f"7 {apart}-123", None, f"212 555 {apart}"]
    want += [f"{alone} {address}", f"1234567890123 {address}"]
    assert [w and new for w, (new, _) in zip(want, found, strict=False)] == want
    assert [n for _, n in found] == [1, 1, 1, 2, 1, 1, 1, 2, 1, 1, 2, 1]
    assert re.fullmatch(r"10 3\d{3} \d{6} \d{5} 99", found[5][0]) and found[9][0].startswith("1234567890 ")


def test_long_mailbox_names_stay_apart(spark):
    names = [f"desleleenpa.{i}" for i in range(100, 400)] + [f"{'a' * 12}{i}{'b' * 48}" for i in range(100, 400)]
    found = [new for new, _ in changed(spark, [f"{name}@example.org" for name in names])]
    assert len(set(found)) == len(names)
    assert all(re.fullmatch(r"[a-z0-9]{11}\.[a-z0-9]{3}@example\.org", new) for new in found[:300])
    assert all(re.fullmatch(r"[a-z0-9]{63}@example\.org", new) for new in found[300:])


def test_everything_else_stays(spark):
    texts = [None, "", "plain", "4539578763621487", "999.1.1.1", "2023-02-30", "version 1.2.3.4.5", "$9.99, 10-12", "a@b", "x" * 20000, "1" * 5000, "12345678901234567890123"]
    assert changed(spark, texts) == [(t, 0) for t in texts]
    assert changed(spark, texts[:0] or ["x"]) == [("x", 0)]


def test_permutation_is_one_to_one(spark):
    numbers = spark.range(17 * 43).select(permuted(F.col("id"), F.lit(17), F.lit(43), "k", "test"))
    assert sorted(r[0] for r in numbers.collect()) == list(range(17 * 43))
