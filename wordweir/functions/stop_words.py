"""Default stop word lists for the CLI."""

# The standard English stop word list of full-text analyzers. Ignored during matching.
ANALYZER_STOP_WORDS = frozenset("""
    a an and are as at be but by for if in into is it no not of on or such that the their then
    there these they this to was will with
    """.split())

# English function words, plus the repost marker "rt". Ignored during mining.
MINING_STOP_WORDS = frozenset("""
    a about above after again against all am an and any are as at be because been before being
    below between both but by can did do does doing don down during each few for from further had
    has have having he her here hers herself him himself his how i if in into is it its itself
    just me more most my myself no nor not now of off on once only or other our ours ourselves out
    over own rt s same she should so some such t than that the their theirs them themselves then
    there these they this those through to too under until up very was we were what when where
    which while who whom why will with you your yours yourself yourselves
    """.split())
