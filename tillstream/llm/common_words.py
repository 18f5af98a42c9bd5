"""Lowercase stop words for English, German, French and Spanish."""

# Articles, forms of "to be", conjunctions, prepositions and pronouns; one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht oder sich sind und von zu
    au avec ce dans de du en est et la le les ne ou par pas pour que qui sont sur un une
    al como con del el es las lo los no o para por se son su una y
    """.split())
