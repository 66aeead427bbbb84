"""Reports on clients and on the engines that process their orders."""
