"""Preparing text corpora for language-model training.

Quality rules, near-duplicate and passage removal, benchmark decontamination,
source mixing, sharding, personal data, URL filters and token files.
"""

from premia.workers import send_by_value

send_by_value()
