"""Build the three dashboard tables from the stored daily and file tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators import reports
from holdercheck.operators.file_reports import build_file_report
from holdercheck.operators.joins import union_all
from holdercheck.operators.ordering import add_row_numbers_small, add_row_numbers

# Rows per page of each table.
PAGE_SIZES = {"summary": 20, "messages": 12, "files": 10}


class Dashboard(NamedTuple):
    """The daily summary, response counts by message, and results by file."""

    summary: DataFrame
    messages: DataFrame
    files: DataFrame

    def sections(self) -> DataFrame:
        """Union the three tables, with a ``section`` column identifying the source of each row."""
        return union_all(
            [
                self.summary.selectExpr(
                    "'summary' AS section", "day AS label", "* EXCEPT (day)"
                ),
                self.messages.selectExpr(
                    "'messages' AS section", "message AS label", "qty AS total"
                ),
                self.files.selectExpr(
                    "'files' AS section",
                    "filename AS label",
                    "pairs_processed AS total",
                    "pairs_active AS active",
                    "pct_active",
                    "pairs_inactive AS inactive",
                    "pct_inactive",
                ),
            ]
        )

    def pages(self) -> DataFrame:
        """Paginate each table in display order, returning ``label``, ``qty``, ``page`` and position (``place``).

        Only the file table grows with the data, so it is the only one that needs a distributed sort.
        """
        ranked_days = add_row_numbers_small(
            self.summary, [F.col("day") == reports.TOTAL_LABEL, "day"], "place"
        )
        files = self.files.select("loaded_on", "import_id", "filename", "rows_ok")
        ranked_files = add_row_numbers(
            files, [F.desc("loaded_on"), F.desc("import_id")], "place"
        )
        tables = {
            "summary": ranked_days.selectExpr("place", "day AS label", "total AS qty"),
            "messages": self.messages.selectExpr("place", "message AS label", "qty"),
            "files": ranked_files.selectExpr(
                "place", "filename AS label", "rows_ok AS qty"
            ),
        }
        return union_all(
            tables[name].selectExpr(
                f"'{name}' AS report",
                f"(place - 1) DIV {page_size} + 1 AS page",
                f"(place - 1) % {page_size} + 1 AS place",
                "label",
                "qty",
            )
            for name, page_size in PAGE_SIZES.items()
        )


def build_dashboard(
    daily: DataFrame,
    file_table: DataFrame,
    report_filter: reports.ReportFilter | None = None,
) -> Dashboard:
    """Build the dashboard. ``report_filter`` does not apply to the file table, because files are not tied to days."""
    filtered = (
        daily if report_filter is None else daily.filter(report_filter.condition())
    )
    return Dashboard(
        reports.build_daily_summary(filtered),
        reports.compute_message_distribution(filtered),
        build_file_report(file_table),
    )
