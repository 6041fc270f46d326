"""Column expressions for extracting transaction fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_coinbase(vin: Column) -> Column:
    """Return whether the first input is a coinbase input; false for an empty or null array."""
    return F.get(vin, 0)["coinbase"].isNotNull()


def output_addresses(script: Column) -> Column:
    """Return an output's legacy ``addresses`` array, falling back to the newer ``address`` field."""
    address = script["address"]
    return F.coalesce(script["addresses"], F.when(address != "", F.array(address)))


def first_address(addresses: Column) -> Column:
    """Return the first address, which the output is credited to; null for an empty or null array."""
    return F.get(addresses, 0)


def address_count(addresses: Column) -> Column:
    """Return the number of addresses, or 0 for a null array."""
    return F.coalesce(F.array_size(addresses), F.lit(0))
