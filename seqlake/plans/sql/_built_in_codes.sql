-- The instrument codes and machine types that apply when no usable list is available.
SELECT * FROM (VALUES
    ('A', 'Illumina-NovaSeq'), ('D', 'Illumina-HiSeq'), ('LH', 'Illumina-NovaSeqX'),
    ('M', 'Illumina-MiSeq'), ('NB', 'Illumina-MiniSeq'), ('SH', 'Illumina-MiSeq'),
    ('VH', 'Illumina-NextSeq')
) AS built_in(instrument_code, machine_type)
