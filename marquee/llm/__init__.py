"""Preparing text for language-model training: scoring, filtering, de-duplicating,
decontaminating, formatting, mixing and sharding documents.

Every operator takes and returns DataFrames, reads whole texts and covers whole tables.
``marquee.llm.jobs`` runs the operators over the tables of a folder.
"""
