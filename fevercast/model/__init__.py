"""Negative-binomial count models: experiments, design, fitting, scoring and diagnostics."""
