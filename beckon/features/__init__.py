"""Member, question, topic and pair features, implemented as functions from typed tables to DataFrames.

Historical features are keyed by ``snapshot`` and use no data after its cutoff. Their names follow
``<u|q>_<measure>_<statistic>``, with a ``_last<n>`` suffix for trailing windows.
"""
