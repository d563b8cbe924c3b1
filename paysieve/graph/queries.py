"""Entry points that run the graph analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows, read_valid_rows
from paysieve.graph import communities, components, exposure, influence, triangles


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of addresses connected directly or indirectly by payments."""
    return components.connected_components(read_valid_rows(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, where funds can flow from any member to any other."""
    return components.strongly_connected_components(read_valid_rows(spark, data_dir))


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of addresses that mostly transact with one another."""
    return communities.detect_communities(clean_rows(spark, data_dir, in_place=True))


def payment_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the three-party payment cycles each address belongs to."""
    return triangles.count_payment_triangles(read_valid_rows(spark, data_dir))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank in the payment graph."""
    return influence.pagerank(clean_rows(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each address's own risk with the risk of its payers."""
    return influence.propagate_risk(clean_rows(spark, data_dir))


def flagged_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops to each address from the nearest sender of a flagged transaction."""
    return exposure.compute_exposure_hops(read_valid_rows(spark, data_dir))


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest time at which flagged funds could have reached each address."""
    return exposure.trace_flagged_funds(read_valid_rows(spark, data_dir))
