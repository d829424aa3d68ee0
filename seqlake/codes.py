"""Error and warning codes reported by jobs.

An invalid file or request never fails a job. Its row is tagged with one of these codes instead.
"""

# Unusable files.
MISSING_FILE = "MISSING_FILE"  # The path does not exist or is a directory.
UNREADABLE_FILE = (
    "UNREADABLE_FILE"  # Not gzip, or corrupt before the end of the first line.
)
EMPTY_FILE = "EMPTY_FILE"  # The file contains no text.
BAD_HEADER = "BAD_HEADER"  # The header does not start with '@'.
SHORT_HEADER = "SHORT_HEADER"  # The header ends before the lane field.
BAD_FILE_NAME = (
    "BAD_FILE_NAME"  # Not a valid name for undemultiplexed reads of lanes 1 to 8.
)

# Missing or misnamed run folders.
RUN_NOT_FOUND = (
    "RUN_NOT_FOUND"  # No path component looks like a run of a known instrument.
)
RUN_BAD_DATE = "RUN_BAD_DATE"  # The date is not six or eight characters long.
RUN_BAD_INSTRUMENT = (
    "RUN_BAD_INSTRUMENT"  # The instrument code is not in the machine-type list.
)
RUN_BAD_NUMBER = "RUN_BAD_NUMBER"  # The run number is not all digits.
RUN_TOO_FEW_PARTS = "RUN_TOO_FEW_PARTS"  # The name ends before the flowcell.
RUN_EXTRA_PARTS = (
    "RUN_EXTRA_PARTS"  # Extra segments follow the flowcell, as in an archive name.
)

# Requests whose files do not form a valid lane.
NOT_R1 = "NOT_R1"  # The requested file is not the forward reads file.
PATH_HEADER_MISMATCH = (
    "PATH_HEADER_MISMATCH"  # A header does not match its folder or file name.
)
FILE_TOO_SMALL = "FILE_TOO_SMALL"  # A file does not exceed the minimum size.
NO_INDEX_FIELD = "NO_INDEX_FIELD"  # A header ends before the barcode field.
NO_BARCODE = "NO_BARCODE"  # A barcode has two characters or fewer.
MIXED_RUNS = "MIXED_RUNS"  # The headers refer to different runs.
MISSING_SAMPLE_SHEET = "MISSING_SAMPLE_SHEET"  # The sample sheet is not a regular file.
UNPAIRABLE = (
    "UNPAIRABLE"  # The R1 file name has a suffix or a different lane than its header.
)

# Valid lanes that could not be archived.
ARCHIVE_EXISTS = (
    "ARCHIVE_EXISTS"  # The archive folder exists or is claimed by an earlier request.
)
WRITE_FAILED = (
    "WRITE_FAILED"  # A file could not be copied. See `error_detail` for the cause.
)

# Malformed manifest lines.
BAD_LINE = "BAD_LINE"  # The line is not a file name, a tab and 32 hex digits.

# Malformed FASTQ records.
INCOMPLETE = "INCOMPLETE"  # One of the record's four lines is missing.
BAD_SEPARATOR = "BAD_SEPARATOR"  # The third line does not start with '+'.
LENGTH_MISMATCH = (
    "LENGTH_MISMATCH"  # The sequence and quality strings differ in length.
)
BAD_BASE = "BAD_BASE"  # A base is not A, C, G, T or N.
BAD_QUALITY = "BAD_QUALITY"  # A quality score is not a visible ASCII character.
