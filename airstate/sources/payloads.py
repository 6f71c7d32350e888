"""Decoding of landed feed responses into state vectors.

A good body is a JSON object ``{"time": <unix s>, "states": [[17 slots], ...]}``. Each
body is parsed once into a VARIANT (``try_parse_json``: malformed text gives null, never
an error) and classified:

* ``not_json``  — not a JSON object, or ``states`` is not a list of lists
* ``empty``     — ``states`` missing, JSON null or an empty list
* ``bad_width`` — the longest state does not have exactly 17 slots
* ``accepted``  — everything else; shorter states are padded with nulls

Slots are typed by their JSON kind, which the variant keeps: a value of the wrong kind
becomes null, whole numbers written with decimals fill integer slots, strings are kept
exactly. The snapshot id is the payload's integer ``time`` in UTC, else the landing time
truncated to the second. Everything runs as built-in expressions in whole-stage code
generation; the states of one body are exploded inside the task that parsed it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.timefmt import epoch_to_snapshot_id
from airstate.schema import STATE_FIELDS, STATE_WIDTH

INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

# A number after any run of other tokens; digits inside strings are passed over.
NUMBER_OUTSIDE_STRING = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
)

OUTCOMES = ("accepted", "empty", "not_json", "bad_width")


def classify(payloads: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse and classify every landed body.

    Adds ``outcome``, ``empty_reason`` (missing / null / empty for empty payloads),
    ``time_epoch`` (the integer ``time`` or null), ``snapshot_epoch``, ``snapshot_id``,
    ``time_source`` and ``states`` (``array<array<variant>>`` for list-of-lists bodies).
    The raw ``body`` column is dropped once parsed unless ``keep_body``.
    """
    # The parser stops after one value. It therefore reads a list of the body and its length:
    # the length comes second only if nothing but blanks follows the object.
    length = F.char_length("body")
    both = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), length.cast("string"), F.lit("]")))
    v = F.try_variant_get(both, "$[0]", "variant")
    alone = F.coalesce(F.try_variant_get(both, "$[1]", "int") == length, F.lit(False))
    is_object = v.isNotNull() & alone & F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$")
    body = ["body"] if keep_body else []
    parsed = payloads.select(
        "payload_id", "landed_at", "feed", *body, v.alias("_v"), is_object.alias("_is_object")
    )
    states_v = F.try_variant_get(F.col("_v"), "$.states", "variant")
    states_list = F.try_variant_get(F.col("_v"), "$.states", "array<variant>")
    lists = F.transform(states_list, lambda s: F.try_variant_get(s, "$", "array<variant>"))
    time_v = F.try_variant_get(F.col("_v"), "$.time", "variant")
    time_epoch = F.when(F.schema_of_variant(time_v).isin(*INT_KINDS), F.try_variant_get(time_v, "$", "bigint"))
    step = parsed.select(
        "payload_id",
        "landed_at",
        "feed",
        *body,
        "_is_object",
        F.when(F.col("_is_object"), states_v).alias("_states_v"),
        F.when(F.col("_is_object"), lists).alias("_lists"),
        F.when(F.col("_is_object"), time_epoch).alias("time_epoch"),
    )
    lists_c = F.col("_lists")
    all_lists = F.forall(lists_c, lambda x: x.isNotNull())
    width = F.array_max(F.transform(lists_c, lambda x: F.size(x)))
    empty_reason = (
        F.when(F.col("_states_v").isNull(), "missing")
        .when(F.is_variant_null(F.col("_states_v")), "null")
        .when(lists_c.isNotNull() & (F.size(lists_c) == 0), "empty")
    )
    outcome = (
        F.when(~F.col("_is_object"), "not_json")
        .when(empty_reason.isNotNull(), "empty")
        .when(lists_c.isNull() | ~all_lists, "not_json")
        .when(width != STATE_WIDTH, "bad_width")
        .otherwise("accepted")
    )
    landed_epoch = F.unix_seconds(F.col("landed_at"))
    snap_epoch = F.coalesce(F.col("time_epoch"), landed_epoch)
    return step.select(
        "payload_id",
        "landed_at",
        "feed",
        *body,
        outcome.alias("outcome"),
        F.when(F.col("_is_object"), empty_reason).alias("empty_reason"),
        "time_epoch",
        snap_epoch.alias("snapshot_epoch"),
        epoch_to_snapshot_id(snap_epoch).alias("snapshot_id"),
        F.when(F.col("time_epoch").isNotNull(), "payload").otherwise("landed").alias("time_source"),
        F.when(F.col("_is_object") & all_lists, lists_c).alias("states"),
    )


def _typed_slot(slot: Column, dtype) -> Column:
    """Type one slot by its JSON kind; a value of the wrong kind gives null."""
    kind = F.schema_of_variant(slot)
    name = dtype.simpleString()
    if name == "string":
        return F.when(kind == "STRING", F.variant_get(slot, "$", "string"))
    if name == "boolean":
        return F.when(kind == "BOOLEAN", F.variant_get(slot, "$", "boolean"))
    if name == "double":
        return F.when(kind.rlike(NUMERIC_KIND), F.try_variant_get(slot, "$", "double"))
    if name in ("bigint", "int"):
        as_double = F.try_variant_get(slot, "$", "double")
        whole = kind.isin(*INT_KINDS) | (kind.rlike(NUMERIC_KIND) & (as_double == F.floor(as_double)))
        return F.when(whole, F.try_variant_get(slot, "$", name))
    if name == "array<int>":
        return F.when(kind.startswith("ARRAY"), F.try_variant_get(slot, "$", "array<int>"))
    raise ValueError(f"no slot decoder for {name}")


def slot(name: str) -> Callable[[Column], Column]:
    """A function that gives the typed slot ``name`` of one state."""
    at, dtype = next((i, kind) for i, (field, kind) in enumerate(STATE_FIELDS) if field == name)
    return lambda state: _typed_slot(F.get(state, F.lit(at)), dtype).cast(dtype)


def explode_states(classified: DataFrame, cap: int | None = None) -> DataFrame:
    """One row per state of each list-of-lists body: payload columns, ``state_pos``, ``state``.

    ``cap`` keeps only positions below it; the filter is applied on the exploded
    position before any slot is typed.
    """
    rows = classified.where(F.col("states").isNotNull()).select(
        "payload_id", "landed_at", "feed", "outcome", "snapshot_id", "snapshot_epoch", "time_epoch",
        F.posexplode("states").alias("state_pos", "state"),
    )
    rows = rows.withColumn("state_pos", F.col("state_pos").cast("int"))
    if cap is not None:
        rows = rows.where(F.col("state_pos") < F.lit(int(cap)))
    return rows


def decode_states(exploded: DataFrame) -> DataFrame:
    """Type the 17 slots of every exploded state into the raw columns (padding with nulls)."""
    slots = [
        _typed_slot(F.get(F.col("state"), i), dtype).cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(STATE_FIELDS)
    ]
    keep = [c for c in exploded.columns if c != "state"]
    return exploded.select(*keep, *slots)


def slot_text(classified_with_body: DataFrame) -> DataFrame:
    """States of list-of-lists bodies as text slots, values as written in the body.

    Takes ``classify(..., keep_body=True)`` output. JSON strings give their decoded text,
    numbers their text as it stands in the body, ``true``/``false`` as text, null as null and nested arrays
    compact JSON. One row per state with ``payload_id``, ``snapshot_id``, ``state_pos``.
    """
    slots = lambda body: F.from_json(body, "states array<array<string>>")["states"]
    plain = slots(F.col("body"))
    quoted = slots(F.regexp_replace("body", NUMBER_OUTSIDE_STRING, '$1"$2"'))
    as_written = lambda p, q: F.when(p.startswith("["), p).otherwise(q)
    text = F.zip_with(plain, quoted, lambda p, q: F.zip_with(p, q, as_written))
    return classified_with_body.where(F.col("states").isNotNull()).select(
        "payload_id", "snapshot_id", F.posexplode(text).alias("state_pos", "slots")
    ).withColumn("state_pos", F.col("state_pos").cast("int"))
