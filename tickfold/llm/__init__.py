"""Text preparation for language model training: filtering, deduplication, mixing, scoring and tokenisation.

Operators select their input columns by name first (``doc_id`` and ``text`` unless documented
otherwise), so extra columns never cause name collisions. Null text is treated as empty. Texts are
always read in full, so task memory scales with the longest text.
"""
