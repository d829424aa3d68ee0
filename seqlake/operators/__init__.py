"""DataFrame-to-DataFrame transformations. None of them accesses sequencing files directly."""
