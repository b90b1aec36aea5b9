"""Dimension listings: suppliers, regions, countries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def list_suppliers(supplier: DataFrame) -> DataFrame:
    """Supplier dimension: id and company name, by id."""
    return supplier.select("supplier_id", "company_name").orderBy("supplier_id")


def list_regions(domestic_region: DataFrame) -> DataFrame:
    """Domestic region dimension: id and name, by id."""
    return domestic_region.select("region_id", "region_name").orderBy("region_id")


def list_countries(country: DataFrame) -> DataFrame:
    """Country dimension: id and name, by id."""
    return country.select("country_id", "country_name").orderBy("country_id")
