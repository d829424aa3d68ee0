"""FASTQ header lines: `@instrument:run:flowcell:lane:tile:x:y read:filtered:control:barcode`.

All fields are kept as strings. A missing field is null and an empty one is ''.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, split, substring_index, translate, when

from seqlake.functions import text

RUN_FIELDS = ("instrument", "run_number", "flowcell_id")
LANE_FIELDS = (*RUN_FIELDS, "lane")
READ_FIELDS = ("read_no", "is_filtered", "control_number", "index_reads")


def is_header(line: Column) -> Column:
    return line.startswith("@") | text.strip(line).startswith("@")


def split_header(line: Column) -> Column:
    """Split the text after '@' on the first space, if any. Return null for non-header lines."""
    return split(text.drop_first_character(_strip_header(line)), " ", 2)


def read_id(line: Column) -> Column:
    """Return the ID shared by a read and its mates (the header up to the first space), or null."""
    return substring_index(_strip_header(line), " ", 1)


def instrument_code(instrument: Column) -> Column:
    """Return the model code by removing all digits from the instrument ID."""
    return translate(instrument, "0123456789", "")


def has_barcode(index_reads: Column) -> Column:
    """Check for a barcode. Files generated without one have a short sample number in this field."""
    return length(index_reads) > 2


def _strip_header(line: Column) -> Column:
    """Trim whitespace around a header. Nearly all headers have none and take the fast path."""
    is_trimmed = line.startswith("@") & (line.cast("binary").substr(-1, 1) > lit(b" "))
    return when(is_trimmed, line).when(is_header(line), text.strip(line))
