"""Panel regressions: within (fixed effects), random effects with Swamy-Arora
variance components, and the Hausman test.  Spark reduces the rows to
cross-product sums; NumPy solves the small systems on the driver."""
