"""Spark pipelines that predict whether a Q&A community member will accept an invitation to answer a question.

Runnable jobs live in :mod:`beckon.plans` and :mod:`beckon.streaming`. They are composed from
:mod:`beckon.features` and :mod:`beckon.models`, which build on the generic :mod:`beckon.operators`.
"""
