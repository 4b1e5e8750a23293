"""Preparation of text corpora, pages, dialogues and vectors for training language models."""
