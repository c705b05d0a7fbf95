"""Plans that apply the floor estimator and its variants to the input tables."""
