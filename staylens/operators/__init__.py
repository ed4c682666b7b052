"""DataFrame-to-DataFrame building blocks: cleaning and validation
(``cleaning``), joins, counts and rankings (``relational``), word operators
(``text``), keyed sampling (``sampling``) and spreading small inputs over the
cores (``partitioning``)."""
