"""Training-data operations on document tables: counting, filtering,
deduplication, decontamination, mixing, sharding, formatting and scoring."""
