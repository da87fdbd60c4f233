"""Cross-document line deduplication using a sharded minimal perfect hash index."""
