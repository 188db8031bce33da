"""CSV extracts at fixed paths, for downstream consumers outside the warehouse."""

import re

from pyspark.sql import DataFrame

from lossbook.sources.csv_files import (
    format_for_report,
    format_header_line,
    read_csv,
    read_csv_text,
    write_csv,
)
from lossbook.storage import SharedPath, scratch_space

_PART_FILE_TEMPLATE = "part-{:05}.csv"
_IS_PART_FILE = re.compile(r"part-\d{5,}\.csv").fullmatch


class Extract:
    """A directory of numbered CSV part files with headers, readable by any CSV reader."""

    def __init__(self, location: SharedPath) -> None:
        self.location = location

    def replace(self, df: DataFrame) -> None:
        """Overwrite the extract with ``df``.

        All files are written to a staging directory first, so a failed job changes nothing. Each
        then atomically replaces the part file with the same number, so readers of a multi-file
        extract may briefly see a mix of old and new files. No files are deleted: surplus part
        files are replaced with header-only files, and files with other names are left untouched.
        """
        with scratch_space(df.sparkSession, within=self.location) as staging_dir:
            output_dir = staging_dir / "rows"
            write_csv(format_for_report(df), output_dir.uri)
            part_files = [
                output_dir / name
                for name in output_dir.names()
                if name.startswith("part-")
            ]
            for part_number in range(
                len(part_files), len(list(filter(_IS_PART_FILE, self.location.names())))
            ):
                part_files.append(staging_dir / _PART_FILE_TEMPLATE.format(part_number))
                part_files[-1].create_text(format_header_line(df.columns))
            for part_number, part_file in enumerate(part_files):
                part_file.publish_as(
                    self.location / _PART_FILE_TEMPLATE.format(part_number)
                )

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the extract as a consumer would. Without a schema, all columns are strings."""
        spark = self.location.spark
        path = self.location.uri
        return (
            read_csv(spark, path, schema, True)
            if schema
            else read_csv_text(spark, path)
        )
