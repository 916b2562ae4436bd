"""Operators that turn raw web pages and documents into training data:
archiving, extraction, filtering, de-duplication, decontamination, secret and
license scans, and packing into sequences."""
