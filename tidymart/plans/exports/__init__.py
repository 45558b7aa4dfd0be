"""Jobs that validate, read and prepare delivered export files from a deliveries table or a directory."""
