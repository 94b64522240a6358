"""Derive new customers, units, attempts, phones and addresses from staged rows.

The ``find_*`` functions take the output of ``prepare_incoming_pairs``. Each keeps the ``import_id`` and
``row_idx`` of the row that introduced the entity, and the stored ``customer_id`` and ``unit_id``,
which are null when the customer or unit is itself new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.phones import (
    classify_phone_type,
    parse_phone_number,
    extract_slot_digits,
)
from holdercheck.functions.text import clean_text, normalize_state
from holdercheck.operators.intake import get_completed_imports
from holdercheck.operators.joins import join_summary
from holdercheck.operators.ordering import first_per_key
from holdercheck.schemas import HAS_PAIR, OPEN, VALID, WAITING

ARRIVAL_ORDER = ("import_id", "row_idx")
PAIR_KEY = ("tax_id", "unit")
ENTITY_ID_COLUMNS = ("customer_id", "unit_id")
ADDRESS_COLUMNS = ("street", "city", "state", "postal_code")

# Maximum length of each text field, in characters. Longer values are truncated.
MAX_LENGTHS = {"name": 255, "street": 255, "city": 100, "postal_code": 20}


def get_promotable_imports(staged: DataFrame, imports: DataFrame) -> DataFrame:
    """Return completed imports that have valid rows to promote, with the ``count`` of those rows."""
    return (
        staged.filter(WAITING)
        .groupBy("import_id")
        .count()
        .join(get_completed_imports(imports), "import_id")
    )


def clean_contacts(staged: DataFrame) -> DataFrame:
    """Clean and truncate the ``name`` and address fields, and normalize the state to a two-letter code."""
    cleaned_columns = {
        field: clean_text(field, max_length)
        for field, max_length in MAX_LENGTHS.items()
    }
    return staged.withColumnRenamed("raw_name", "name").withColumns(
        {**cleaned_columns, "state": normalize_state("state")}
    )


def _extract_valid_phones(
    df: DataFrame, slots: Column | str, keep_columns: Sequence[str]
) -> DataFrame:
    non_empty_slots = df.select(
        *keep_columns, F.posexplode(slots).alias("index", "digits")
    ).filter("digits <> ''")
    parsed = non_empty_slots.select(
        *keep_columns,
        F.expr("index + 1 AS slot"),
        parse_phone_number(F.col("digits")).alias("number"),
    )
    return parsed.filter("number IS NOT NULL").withColumn(
        "kind", classify_phone_type("number")
    )


def unpivot_phones(staged: DataFrame) -> DataFrame:
    """Return one row per valid phone slot of each staged row, with its ``slot``, ``number`` and ``kind``."""
    return _extract_valid_phones(staged, extract_slot_digits(), ARRIVAL_ORDER)


def deduplicate_pairs_per_file(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the first valid row per file and pair, with ``columns`` and the occurrence count in ``copies``."""
    key_columns = ["import_id", *PAIR_KEY]
    grouped = staged.filter(f"{VALID} AND {HAS_PAIR}").groupBy(*key_columns)
    deduplicated = grouped.agg(
        F.min(F.struct("row_idx", *columns)).alias("first"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select(*key_columns, "first.*", "copies")


def count_distinct_pairs(staged: DataFrame) -> DataFrame:
    """Count the distinct valid ``pairs`` in each import."""
    return (
        staged.filter(VALID)
        .groupBy("import_id")
        .agg(F.count_distinct(*PAIR_KEY).alias("pairs"))
    )


def resolve_keys(df: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """Look up the stored ``customer_id`` and ``unit_id`` for each row's pair, leaving null where there is no match.

    Bulk loads can store duplicate keys. The oldest row (lowest id) is used, so the joins never fan out.
    """
    customer_ids = (
        customers.groupBy("tax_id").agg(F.expr("min(id) AS customer_id")).dropna()
    )
    unit_ids = (
        units.groupBy("customer_id", "unit").agg(F.expr("min(id) AS unit_id")).dropna()
    )
    # Put unit first: sorting is faster with a high-cardinality leading key, and customer_id is null for all new customers.
    return join_summary(
        join_summary(df, customer_ids, ["tax_id"]), unit_ids, ["unit", "customer_id"]
    )


def prepare_incoming_pairs(
    pending: DataFrame, customers: DataFrame, units: DataFrame
) -> DataFrame:
    """Keep the first row per file and pair, clean it and look up its stored ids. Later duplicates are dropped."""
    pairs = pending.filter(HAS_PAIR).select(
        *ARRIVAL_ORDER,
        *PAIR_KEY,
        "raw_name",
        *ADDRESS_COLUMNS,
        extract_slot_digits().alias("slots"),
    )
    deduplicated = first_per_key(pairs, [*PAIR_KEY, "import_id"], ["row_idx"])
    return resolve_keys(clean_contacts(deduplicated), customers, units)


def get_arrival_order(df: DataFrame) -> list[str]:
    """Return the columns that sort new entities in arrival order."""
    return [name for name in (*ARRIVAL_ORDER, "slot") if name in df.columns]


def find_new_customers(incoming: DataFrame) -> DataFrame:
    """Return new tax ids, taking each name from the tax id's last pair in the first file that contains it."""
    unmatched = incoming.filter("customer_id IS NULL").select(
        *ARRIVAL_ORDER, "tax_id", "name"
    )
    return first_per_key(unmatched, ["tax_id"], ["import_id", F.desc("row_idx")])


def find_new_units(incoming: DataFrame) -> DataFrame:
    """Return pairs with no stored unit. The same unit number under a different customer is a separate unit."""
    unmatched = incoming.filter("unit_id IS NULL").select(
        *ARRIVAL_ORDER, *PAIR_KEY, "customer_id"
    )
    return first_per_key(unmatched, PAIR_KEY, ARRIVAL_ORDER)


def _find_new_rows(
    df: DataFrame, natural_key: Sequence[str], stored: DataFrame, parent_id_column: str
) -> DataFrame:
    """Return the first row per ``natural_key`` that is not in ``stored``, which holds the equivalent id-based key.

    Rows with a null ``parent_id_column`` belong to a new customer or unit, so they cannot already be stored. They
    bypass the anti-join, where their identical keys would cause skew by landing in a single task.
    """
    existing_parent_rows = first_per_key(
        df.filter(F.isnotnull(parent_id_column)), stored.columns, get_arrival_order(df)
    )
    new_parent_rows = first_per_key(
        df.filter(F.isnull(parent_id_column)), natural_key, get_arrival_order(df)
    )
    return existing_parent_rows.join(
        stored.distinct(), stored.columns, "left_anti"
    ).unionByName(new_parent_rows)


def find_unqueued_pairs(incoming: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return pairs with no open attempt. Previously checked pairs are included so that they are requeued."""
    pairs = incoming.select(*ARRIVAL_ORDER, *PAIR_KEY, *ENTITY_ID_COLUMNS)
    queued = attempts.filter(OPEN).select(*ENTITY_ID_COLUMNS)
    return _find_new_rows(pairs, PAIR_KEY, queued, "unit_id")


def find_new_phones(incoming: DataFrame, phones: DataFrame) -> DataFrame:
    """Return phone numbers that are not yet stored for their customer."""
    candidates = _extract_valid_phones(
        incoming, "slots", [*ARRIVAL_ORDER, "tax_id", "customer_id"]
    )
    return _find_new_rows(
        candidates,
        ["tax_id", "number"],
        phones.select("customer_id", "number"),
        "customer_id",
    )


def find_new_addresses(incoming: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return addresses that have a street and are new for their unit and ``postal_key`` (the postal code, or '')."""
    candidates = incoming.filter("street IS NOT NULL").selectExpr(
        *ARRIVAL_ORDER,
        *PAIR_KEY,
        *ENTITY_ID_COLUMNS,
        *ADDRESS_COLUMNS,
        "coalesce(postal_code, '') AS postal_key",
    )
    stored_key = F.coalesce(
        clean_text("postal_code", MAX_LENGTHS["postal_code"]), F.lit("")
    )
    stored = addresses.select("unit_id", stored_key.alias("postal_key"))
    return _find_new_rows(candidates, [*PAIR_KEY, "postal_key"], stored, "unit_id")
