"""Parse landed JSON lines into bronze rows, rescuing what does not fit.

Every line is parsed once into a VARIANT and viewed as a ``map<string, variant>``
(NULL when the line is not a JSON object). From that map, all inside the JVM:

- each declared field takes its typed value when the JSON value has the right
  kind (string, ``YYYY-MM-DD`` date string, number, integer within INT range);
  JSON ``null`` or a missing key gives NULL;
- a declared field whose value has the wrong kind becomes NULL and is *rescued*,
  and so is any key that equals a declared field except for letter case;
- any other key is a *new key*: it becomes a nullable STRING column holding
  the value's JSON text, strings unquoted (schema evolution);
- ``_rescued_data`` is NULL when nothing was rescued, otherwise a JSON object
  from each rescued key to its original value; a line that is not a JSON
  object gives NULL data columns and ``{"_corrupt_record": <line>}``;
- of a key that an object repeats, the last value counts.

Most lines need none of this: when the typed values of a line, written as JSON, give the line again, nothing can be
wrong with it (:func:`read_plainly`). Only other lines are parsed into a VARIANT.

A bad value never fails the load.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.entities import METADATA_COLUMNS, Entity

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_OBJ = "_obj"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Within this context, an object that repeats a key is an object, and the key's last value counts.

    Queries must be run inside it; the session's own setting is put back afterwards.
    """
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def object_map_expr() -> Column:
    """``map<string, variant>`` of a line in column ``value`` that is one JSON object; NULL otherwise.

    The parser stops after the first JSON value, so the line is parsed as the value of a key, where other
    text behind it is an error. Only a brace that closes the outer object, or a comma and a further key,
    would still hide what follows; lines that may have these must also parse as the one element of an array.
    """
    return F.expr(r"""
        CASE WHEN NOT regexp_like(value, '[}]\\s*[},]')
               OR size(try_cast(try_parse_json(concat('[', value, ']')) AS array<variant>)) = 1
             THEN try_variant_get(try_parse_json(concat('{"line":', value, '}')), '$.line', 'map<string, variant>')
        END""")


def read_plainly(entity: Entity, new_keys: Sequence[str]) -> tuple[Column, Column, list[str]]:
    """Typed values of a line in column ``value``, whether they tell all that it says, and the keys they cover.

    The second column refers to the values as ``_read`` and to their JSON text as ``_written``.

    Spark's JSON reader is fast but lenient: it takes numbers for text and passes over unknown keys. Writing its
    values as JSON shows such a difference. Blanks do not count, as they are kept inside of values.
    """
    lowered = [k.lower() for k in new_keys]
    simple = [k for k in new_keys if lowered.count(k.lower()) == 1 and k.isidentifier()] if len(new_keys) < 100 else []
    fields = [*entity.declared, *((k, "string") for k in simple)]
    # Dates are read as text, since the reader takes more forms of them.
    values = F.from_json("value", ", ".join(f"`{name}` {'string' if kind == 'date' else kind}" for name, kind in fields))
    read, written = F.col("_read"), F.col("_written")
    same = (written == F.col("value")) | (F.replace(written, F.lit(" "), F.lit("")) == F.replace("value", F.lit(" "), F.lit("")))
    for name, kind in entity.declared:
        # The reader also takes "NaN" for a number, and keeps the sign of zero.
        if kind == "double":
            same = same & (read[name].isNull() | ((F.abs(read[name]) < float("inf")) & (read[name] != 0)))
        elif kind == "date":
            same = same & (read[name].isNull() | (read[name].rlike(_DATE_PATTERN) & read[name].try_cast("date").isNotNull()))
    return values, F.coalesce(same, F.lit(False)), [name for name, _ in fields]


def typed_value(x: Column, t: Column, kind: str) -> tuple[Column, Column]:
    """Typed value of a declared field and a flag telling that it did not convert.

    ``x`` is the field's VARIANT value (NULL when the key is missing) and ``t``
    its kind as named by ``schema_of_variant``.
    """
    absent = x.isNull() | (t == F.lit("VOID"))
    if kind == "string":
        val = F.when(t == F.lit("STRING"), F.variant_get(x, "$", "string"))
    elif kind == "date":
        s = F.when(t == F.lit("STRING"), F.variant_get(x, "$", "string"))
        val = F.when(s.rlike(_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
    elif kind == "double":
        is_number = t.isin("BIGINT", "DOUBLE") | t.startswith(F.lit("DECIMAL"))
        val = F.when(is_number, F.try_variant_get(x, "$", "double"))
    elif kind == "int":
        val = F.when(t == F.lit("BIGINT"), F.try_variant_get(x, "$", "int"))
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    bad = (~absent) & val.isNull()
    return val, bad


def _json_text(x: Column) -> Column:
    """JSON text of a value, strings unquoted, JSON null as NULL."""
    t = F.schema_of_variant(x)
    return (
        F.when(x.isNull() | (t == F.lit("VOID")), F.lit(None).cast("string"))
        .when(t == F.lit("STRING"), F.variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


def _is_case_variant(k: Column, declared: Sequence[str]) -> Column:
    lowered = [d.lower() for d in declared]
    return F.lower(k).isin(lowered) & ~k.isin(list(declared))


def is_new_key(k: Column, declared: Sequence[str]) -> Column:
    """A key that is neither declared nor a declared field in other letter case."""
    return ~F.lower(k).isin([d.lower() for d in declared]) & ~k.isin(list(declared))


def line_keys(lines: DataFrame) -> DataFrame:
    """One row per (line, top-level key) of every JSON-object line."""
    return lines.select("*", F.explode(F.map_keys(object_map_expr())).alias("key"))


def discover_new_keys(lines: DataFrame, entity: Entity, known: Sequence[str] = ()) -> list[str]:
    """Distinct new keys carried by the lines and not in ``known``, sorted.

    A cheap key scan (``json_object_keys``, no value parsing) first keeps only
    lines that name a key outside the declared and known ones; the exact
    parse then runs on those lines alone, so a feed without new keys costs
    one light pass. A distributed distinct; only the key names, which become
    columns, reach the driver.
    """
    skip = F.array(*[F.lit(k) for k in list(entity.field_names) + list(known)])
    usual = F.array(*[F.lit(k) for k in entity.field_names])
    named = lines.select("value", F.json_object_keys("value").alias("_named"))
    candidates = named.where((F.col("_named") != usual) & (F.size(F.array_except("_named", skip)) > 0))
    keys = (
        candidates.select(F.explode(F.map_keys(object_map_expr())).alias("key"))
        .where(is_new_key(F.col("key"), entity.field_names) & ~F.col("key").isin(list(known)))
        .distinct()
        .collect()
    )
    return sorted(r["key"] for r in keys)


def column_names(entity: Entity, new_keys: Sequence[str]) -> dict[str, str]:
    """Column of each new key: the key itself, unless Spark would take it for another column.

    Column names do not tell letter case apart. Of keys that differ in case only, the last in text order
    (the one in small letters) keeps its name; the others, and keys named like a metadata column, get a
    suffix drawn from the key.
    """
    taken = {c.lower() for c in (*entity.field_names, "_rescued_data", *METADATA_COLUMNS, "_line_number", "_batch")}
    names = {}
    for key in sorted(new_keys, reverse=True):
        names[key] = key if key and key.lower() not in taken else f"{key}_{hashlib.sha256(key.encode()).hexdigest()[:8]}"
        taken.add(names[key].lower())
    return names


def quoted(name: str) -> Column:
    """The column of that very name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def bronze_columns(entity: Entity, new_keys: Sequence[str]) -> list[str]:
    """Bronze output columns in order: declared, new keys, rescue, metadata."""
    names = column_names(entity, new_keys)
    return entity.field_names + [names[k] for k in new_keys] + ["_rescued_data", *METADATA_COLUMNS]


def parse_lines(lines: DataFrame, entity: Entity, new_keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Bronze rows for landed lines of one entity.

    ``lines`` has the landed-lines shape (``file_path, line_number, value,
    ingested_at, file_modified_at, file_size_bytes``) and may be a streaming
    DataFrame. The result has :func:`bronze_columns` plus ``_line_number``,
    the line's position in its file, which orders versions landed in one file,
    and the ``carry`` columns of ``lines`` passed through unchanged.
    """
    declared = entity.field_names
    m, plain = F.col(_OBJ), F.col("_plain")
    values, is_plain, covered = read_plainly(entity, new_keys)
    # Without their text, plain lines pass through the full parse as NULL.
    read = lines.select("*", values.alias("_read")).select("*", F.to_json("_read").alias("_written")).select("*", is_plain.alias("_plain"))
    parsed = read.withColumn("value", F.when(~plain, F.col("value"))).select("*", object_map_expr().alias(_OBJ))
    # Each declared field's value and kind are computed once, in their own
    # projection, and referenced from there.
    with_values = parsed.select("*", *[F.try_element_at(m, F.lit(f)).alias(f"_x_{f}") for f in declared])
    with_kinds = with_values.select("*", *[F.schema_of_variant(F.col(f"_x_{f}")).alias(f"_t_{f}") for f in declared])

    found = {f: typed_value(F.col(f"_x_{f}"), F.col(f"_t_{f}"), kind) for f, kind in entity.declared}
    typed = with_kinds.select("*", *[value.alias(f"_v_{f}") for f, (value, _) in found.items()])
    absent = lambda f: F.col(f"_x_{f}").isNull() | (F.col(f"_t_{f}") == F.lit("VOID"))
    staged = typed.select("*", *[(~absent(f) & F.col(f"_v_{f}").isNull()).alias(f"_bad_{f}") for f in declared])

    def rescued_pred(k: Column, _x: Column) -> Column:
        cond = _is_case_variant(k, declared)
        for field in declared:
            cond = cond | ((k == F.lit(field)) & F.col(f"_bad_{field}"))
        return cond

    # Only rows with a bad declared value or a key that has no column can have
    # anything to rescue; keys are looked at one by one for those rows alone.
    has_column = [F.col(f"_x_{f}") for f in declared] + [F.try_element_at(m, F.lit(k)) for k in new_keys]
    n_known = reduce(add, [x.isNotNull().cast("int") for x in has_column])
    suspect = (F.size(m) > n_known) & F.exists(F.map_keys(m), lambda k: _is_case_variant(k, declared))
    for field in declared:
        suspect = suspect | F.col(f"_bad_{field}")
    rescued = (
        F.when(plain, F.lit(None).cast("string"))
        .when(m.isNull(), F.to_json(F.create_map(F.lit("_corrupt_record"), F.col("value"))))
        .when(suspect, F.to_json(F.map_filter(m, rescued_pred)))
        .otherwise(F.lit(None).cast("string"))
    )

    def either(key: str, value: Column, kind: str = "string") -> Column:
        return F.when(plain, F.col("_read").getField(key).try_cast(kind)).otherwise(value) if key in covered else value

    out = [either(f, F.col(f"_v_{f}"), kind).alias(f) for f, kind in entity.declared]
    names = column_names(entity, new_keys)
    out += [either(k, _json_text(F.try_element_at(m, F.lit(k)))).alias(names[k]) for k in new_keys]
    out += [
        rescued.alias("_rescued_data"),
        F.col("ingested_at").alias("_ingested_at"),
        F.col("file_path").alias("_source_file"),
        F.col("file_modified_at").alias("_file_modified_at"),
        F.col("file_size_bytes").cast("bigint").alias("_file_size_bytes"),
        F.col("line_number").cast("int").alias("_line_number"),
        *[F.col(c) for c in carry],
    ]
    # Emit the parsed row through a one-element generator: filters that later
    # layers put on parsed columns (silver validity, audits) then stay above
    # the parse instead of being pushed below it with the whole JSON parse
    # inlined once per referenced column. Generators run uncompiled, so this
    # one only takes columns that are finished.
    rows = staged.select(*out)
    return rows.select(F.inline(F.array(F.struct(*[quoted(c) for c in rows.columns]))))


def is_corrupt(rescued: Column) -> Column:
    """True for bronze rows whose line was not a JSON object."""
    return rescued.startswith(F.lit('{"_corrupt_record":'))
