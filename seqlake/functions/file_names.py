"""Names of undemultiplexed FASTQ files: `Undetermined_S0_[L00<lane>_]<role>_001.fastq.gz`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from seqlake.functions import paths

# A lane's file roles in manifest order: forward reads, reverse reads and the two index reads.
ROLES = ("R1", "R2", "I1", "I2")
COMPANION_ROLES = ROLES[1:]

# Conventional name of the sample sheet in the same directory as the FASTQ files.
SAMPLE_SHEET = "sample_sheet.csv"

# Accepted file name patterns. The unescaped dots match any character, and any suffix may follow.
_FASTQ_NAME = "(?s)^Undetermined_S0_((?:L00[1-8]_)?[RI][12])_001.fastq.gz"
_FORWARD_READS_NAME = "(?s)R1_001.fastq"


def role_ending(role: str) -> str:
    return f"_{role}_001.fastq.gz"


def extract_tag(name: Column) -> Column:
    """Extract the lane and role tag, such as 'L002_I1' or 'R2', or '' if the name is invalid."""
    return regexp_extract(name, _FASTQ_NAME, 1)


def extract_role(tag: Column) -> Column:
    return substring_index(tag, "_", -1)


def extract_lane(tag: Column) -> Column:
    """Extract the lane digit, or '' if the tag has none."""
    return tag.substr(4, 1)


def is_canonical_name(name: Column) -> Column:
    """Check whether the name matches the convention exactly, with no suffix such as `.part`."""
    return name.rlike(_FASTQ_NAME.replace(".", r"\.") + r"\z")


def forward_reads_path(path: Column) -> Column:
    """Return the sibling R1 path for a file with a valid FASTQ name."""
    name = regexp_replace(paths.basename(path), "(?s)^(.*?_)[RI][12](?=_001)", "$1R1")
    return paths.replace_basename(path, name)


def is_forward_reads(path: Column) -> Column:
    return paths.basename(path).rlike(_FORWARD_READS_NAME)


def sibling_path(r1_path: Column, role: Column) -> Column:
    """Return the path of an R1 file's sibling with `role`, based only on the file name."""
    name = paths.basename(r1_path)
    suffix_replaced = regexp_replace(
        name, lit(r"R1(?<=_R1)(?=_001\.fastq\.gz\z)"), role
    )
    all_replaced = replace(name, lit("R1"), role)
    sibling_name = when(name.contains("_L"), suffix_replaced).otherwise(all_replaced)
    return paths.replace_basename(r1_path, sibling_name)


def matches_lane(r1_path: Column, lane: Column) -> Column:
    """Check whether an R1 file name has no lane segment or ends with the suffix for `lane`."""
    name = paths.basename(r1_path)
    expected_suffix = concat(lit("L00"), lane, lit(role_ending("R1")))
    return ~name.contains("_L") | name.endswith(expected_suffix)


def archived_name(name: Column, lane: Column) -> Column:
    """Return a FASTQ file's name in the archive, adding the lane if it is missing."""
    lane_segment = concat(lit("_S0_L"), paths.pad_lane(lane), lit("_"))
    return when(name.contains("_L"), name).otherwise(
        replace(name, lit("_S0_"), lane_segment)
    )
