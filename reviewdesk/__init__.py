"""Spark quality-review analytics for a question-answering service.

Every job is a function of ``(spark, source)`` that returns a DataFrame, where ``source`` is
a directory containing the six raw tables or a :class:`Tables` built from any other storage.
"""

from reviewdesk.policy import LinkPrefixes, NoteSearch, QueuePolicy
from reviewdesk.sources.tables import Tables

__all__ = ["LinkPrefixes", "NoteSearch", "QueuePolicy", "Tables"]
