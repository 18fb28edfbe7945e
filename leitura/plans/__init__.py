"""The literacy-indicator pipeline built from the generic operators.

``literacy`` holds the domain constants and one function per silver or gold
table; ``refresh`` writes the layers; ``queries`` exposes every job as a
function of (spark, root) over the source tables found under ``root``.
"""
