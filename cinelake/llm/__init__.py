"""Operators for building language-model training corpora from whole documents."""
