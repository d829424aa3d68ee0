"""Readers for the input tables, the machine-type list, folder trees and gzipped FASTQ files."""
