"""Training-text preparation: deduplication, decontamination, filtering and tokenising.

Every operator takes a DataFrame and the names of its id and text columns,
ignores all other columns, and returns a DataFrame keyed by the id.
``jobs`` applies each operator to a folder of tables.
"""
