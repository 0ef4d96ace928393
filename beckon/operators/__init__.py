"""Generic DataFrame operators, independent of domain entities such as members and questions.

None of them moves a whole table or an unbounded group into a single task, regardless of key skew.
"""
