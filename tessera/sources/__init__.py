"""Readers for the delimited text inputs and writers for results and tables."""

from tessera.sources.readers import (
    read_adjacency,
    read_arff,
    read_businesses,
    read_contact_events,
    read_item_matrix,
    read_items,
    read_lines,
    read_profiles,
    read_ratings,
    read_reviews,
)
from tessera.sources.writers import (
    path_exists,
    read_keyed_table,
    upsert_table,
    write_lines,
    write_table,
)
