"""Preparation of text corpora for language-model training: near-duplicate search,
decontamination, language identification, mixing, tokenizing and scoring."""
