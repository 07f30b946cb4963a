"""Weekly climate, strain and case series, and the training table built from them."""
