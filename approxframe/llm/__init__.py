"""Operators for preparing large text corpora: screening, de-duplication, decontamination and mixing."""
