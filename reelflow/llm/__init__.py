"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and a job that runs it over the
corpus tables (`documents`, `labels`, `benchmark`, `embeddings`) below a folder:

token_counts      tokens per document under a published tokenizer
packing           documents packed into fixed-length training sequences
quality_rules     a cascade of cheap-first rejection rules
simhash           near-duplicate groups by fingerprints a few bits apart
decontamination   documents that hold benchmark items
context_tree      code length of texts under a context-tree model
preference        quality scores learnt from preference pairs
revisits          archived "not modified" captures joined to their content
hash_tree         placement of documents on a tree of storage shards
licenses          license mentions found by ordered signature rules
neighbour_graph   nearest vectors by search in a graph of near neighbours
importance        documents drawn to read like a target text
piece_table       texts rearranged for filling gaps, and restored
"""
