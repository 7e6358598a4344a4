SELECT * FROM containers
