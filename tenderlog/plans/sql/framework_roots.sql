-- uses: framework_chains
SELECT cig, root_cig, depth, in_cycle FROM roots
