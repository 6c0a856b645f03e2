"""The daily per-user marts, the first-order registry they depend on, and the jobs that refresh them."""
