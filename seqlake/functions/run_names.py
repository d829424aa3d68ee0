"""Run names: `<YYMMDD or YYYYMMDD>_<instrument>_<run number>_<flowcell>`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    lpad,
    split,
    when,
)

from seqlake import codes
from seqlake.functions import headers, text

# Instrument codes whose run folders prefix the flowcell ID with its slot, such as A or B.
SLOT_PREFIX_CODES = ("A", "D", "LH", "NB", "SH")


def split_run_name(run_name: Column) -> Column:
    """Split a run name into date, instrument, run number, flowcell and any remainder."""
    return split(coalesce(run_name, lit("")), "_", 5)


def first_error(parts: Column, machine_type: Column) -> Column:
    """Validate run name segments from left to right and return the first error code, or null."""
    date, instrument, run_number, flowcell, remainder = (
        get(parts, index) for index in range(5)
    )
    return (
        when(~length(date).isin(6, 8), codes.RUN_BAD_DATE)
        .when(instrument.isNull(), codes.RUN_TOO_FEW_PARTS)
        .when(machine_type.isNull(), codes.RUN_BAD_INSTRUMENT)
        .when(~text.is_digits(run_number), codes.RUN_BAD_NUMBER)
        .when(flowcell.isNull(), codes.RUN_TOO_FEW_PARTS)
        .when(remainder.isNotNull(), codes.RUN_EXTRA_PARTS)
    )


def format_iso_date(date: Column) -> Column:
    """Format YYMMDD or YYYYMMDD as YYYY-MM-DD, without checking that it is a valid date."""
    full_date = lpad(date, 8, "20")
    return concat_ws(
        "-", full_date.substr(1, 4), full_date.substr(5, 2), full_date.substr(7, 2)
    )


def flowcell_id(flowcell: Column, instrument: Column) -> Column:
    """Return the flowcell ID as it appears in FASTQ headers, without any slot prefix."""
    has_slot = headers.instrument_code(instrument).isin(*SLOT_PREFIX_CODES)
    return when(has_slot, text.drop_first_character(flowcell)).otherwise(flowcell)
