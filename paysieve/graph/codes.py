"""Encode addresses as 64-bit integers to avoid shuffling address strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.sources.scratch import materialize


class AddressEncoder:
    """Map each ``address`` in ``addresses`` to a unique integer code, preserving nulls.

    ``addresses`` must be materialized and distinct. Codes are hashes, so encoding needs no join
    and their order is arbitrary. The salt is incremented until there are no hash collisions.
    """

    def __init__(self, addresses: DataFrame):
        self._addresses, self._salt = addresses, 0
        while (
            not addresses.groupBy(self.encode("address"))
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            self._salt += 1

    @classmethod
    def of(cls, transactions: DataFrame) -> AddressEncoder:
        """Build an encoder for all sending and receiving addresses in ``transactions``."""
        address_col = F.explode(F.array("sending_address", "receiving_address")).alias(
            "address"
        )
        return cls(materialize(transactions.select(address_col).distinct()))

    def sql(self, col_name: str) -> str:
        """Return a SQL expression that encodes the address in ``col_name``."""
        return f"if({col_name} IS NULL, NULL, {_hash_expr(col_name, self._salt)})"

    def encode(self, col_name: str) -> Column:
        """Return a column that encodes the address in ``col_name``."""
        return F.expr(self.sql(col_name))

    def with_addresses(self, df: DataFrame) -> DataFrame:
        """Replace the encoded ``id`` column of ``df`` with the original ``address``."""
        address_lookup = self._addresses.select(
            "address", self.encode("address").alias("id")
        )
        return df.join(address_lookup, "id", "left").drop("id")


def _hash_expr(col_name: str, salt: int) -> str:
    return f"xxhash64({salt}, {col_name})"
