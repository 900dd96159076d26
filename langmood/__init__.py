"""langmood: how online communities talk about a set of keywords
(programming languages by default), as Spark jobs.

The import turns raw comments into a store of annotated comments (keyword
list and one sentiment class per sentence); the analysis turns stored
comments into language mentions and reports averages, rankings, extremes
and monthly trends. Every step is a DataFrame transformation.
"""
