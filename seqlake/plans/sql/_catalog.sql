SELECT * FROM {{_described_store}} WHERE is_fastq
