SELECT cid, bdate, gen FROM tidied_demographics
