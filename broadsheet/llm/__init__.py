"""Preparation of text corpora for language-model training: filter, deduplicate, mix and pack.

This subpackage is optional. It uses shared helpers from the core library, which never imports it.
"""
