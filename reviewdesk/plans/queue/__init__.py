"""Pipeline stages that build the quality-review queue.

``reviewed`` finds questions that need no review, ``cohorts`` classifies each assignee's daily
tasks, ``quotas`` computes how many to review, and ``lanes`` selects the tasks and merges them with
``complaints`` and popular questions. ``planning`` and ``publishing`` consume the result.
"""
