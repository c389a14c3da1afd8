"""Readers for the raw inputs: tables of dump lines, credit records, statuses
and FASTQ lines, and plain text files read as lines or records."""

from quadrant.sources.tables import (
    CREDIT_RECORDS_SCHEMA,
    FASTQ_LINES_SCHEMA,
    PAGECOUNT_LINES_SCHEMA,
    STATUSES_SCHEMA,
    read_table,
    read_table_stream,
    table_path,
)
from quadrant.sources.raw import (
    read_credit_list,
    read_fastq_files,
    read_pagecount_dumps,
    read_status_stream,
)
from quadrant.sources.text import read_indexed_lines, read_lines, read_records
