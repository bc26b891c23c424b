"""The bronze, silver and gold layers and the jobs that write them."""
