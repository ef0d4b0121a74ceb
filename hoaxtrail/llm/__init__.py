"""Preparing text for language-model training: cleaning, de-duplication, packing and sharding of documents."""
