"""Action lists: JSON arrays of entries such as `{"action_type": "purchase", "value": "3"}`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.binding import let
from adloom.functions.json_text import parse_object_array
from adloom.functions.numbers import TOTAL_TYPE, read_amount

# Enough precision for any list, with headroom for downstream sums to keep all six decimal places.
_ACTION_TOTAL_TYPE = "decimal(27,6)"


def parse_action_entries(text: Column, value_schema: str = "string") -> Column:
    """Parse each entry's `action_type` and `value`; return null if `text` is not a JSON array."""
    return parse_object_array(text, f"struct<action_type:string,value:{value_schema}>")


def values_of_type(entries: Column, action_type: str) -> Column:
    """Return the values of the entries matching `action_type`, in list order."""
    return F.filter(entries, lambda entry: entry["action_type"] == action_type)["value"]


def action_total(entries: Column, action_type: str) -> Column:
    """Sum the valid values for `action_type`; return zero if there are none, null for a null list."""
    return F.aggregate(
        values_of_type(entries, action_type),
        F.lit(0).cast(_ACTION_TOTAL_TYPE),
        lambda acc, value: F.coalesce(acc + read_amount(value), acc).cast(
            _ACTION_TOTAL_TYPE
        ),
    )


def sum_by_action_type(**action_lists: Column) -> Column:
    """Return one struct per `action_type` with a valid value, holding its sum in each named list.

    A sum is null if that list has no valid value for the type. Entries are sorted by type and each
    group is summed, so the cost for a long list is dominated by the sort.
    """

    def get_valid_entries(list_index: int, entries: Column) -> Column:
        def parse_entry(entry: Column) -> Column:
            return F.struct(
                entry["action_type"].alias("action_type"),
                F.lit(list_index).alias("list_no"),
                read_amount(entry["value"]).alias("amount"),
            )

        return F.filter(
            F.coalesce(F.transform(entries, parse_entry), F.array()),
            lambda entry: entry["action_type"].isNotNull()
            & entry["amount"].isNotNull(),
        )

    def sum_for_list(group: Column, list_index: int) -> Column:
        def add_amount(acc: Column, entry: Column) -> Column:
            amount = F.when(entry["list_no"] == list_index, entry["amount"])
            return F.coalesce(acc + amount, acc, amount).cast(_ACTION_TOTAL_TYPE)

        return F.aggregate(
            group, F.lit(None).cast(_ACTION_TOTAL_TYPE), add_amount
        ).cast(TOTAL_TYPE)

    def aggregate_group(group: Column) -> Column:
        sums = (
            sum_for_list(group, list_index).alias(name)
            for list_index, name in enumerate(action_lists)
        )
        return F.struct(group[0]["action_type"].alias("action_type"), *sums)

    entries = F.concat(
        *(
            get_valid_entries(*indexed_list)
            for indexed_list in enumerate(action_lists.values())
        )
    )
    return F.transform(
        let(F.sort_array(entries), _split_by_action_type), aggregate_group
    )


def _split_by_action_type(ordered: Column) -> Column:
    """Split a sorted array of entries into one subarray per action type."""

    def get_end_offset(entry: Column, index: Column) -> Column:
        same_type_as_next = entry["action_type"].eqNullSafe(
            F.get(ordered, index + 1)["action_type"]
        )
        return F.when(~same_type_as_next, index + 1)

    def split_at_offsets(end_offsets: Column) -> Column:
        def slice_group(end: Column, group_index: Column) -> Column:
            start = F.coalesce(F.get(end_offsets, group_index - 1), F.lit(0))
            return F.slice(ordered, start + 1, end - start)

        return F.transform(end_offsets, slice_group)

    return let(
        F.filter(F.transform(ordered, get_end_offset), lambda end: end.isNotNull()),
        split_at_offsets,
    )
