SELECT hostname AS node, ip_address AS address, admin_username AS contact FROM nodes
