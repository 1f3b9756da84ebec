"""Where a warehouse keeps its layers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """Folders of one warehouse root: bronze, silver, gold and reports."""

    root: str
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/silver_sales_data"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"
